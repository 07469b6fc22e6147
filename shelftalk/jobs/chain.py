"""The sample, preprocess and vectorize pipeline, resumable from any stage."""

import hashlib
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from shelftalk.jobs import preprocess, sample, vectorize
from shelftalk.operators.preprocessing import DEFAULT_LIMITS, LengthLimits
from shelftalk.operators.sampling import DEFAULT_RULES, SamplingRules
from shelftalk.sources import filesystem
from shelftalk.sources.stop_words import load_stop_words


class StageFolders(NamedTuple):
    """The output directory of each stage."""

    sample: str
    preprocessed: str
    book_vectors: str

    @classmethod
    def inside(cls, work_dir: str) -> "StageFolders":
        """Build the stage output paths under ``work_dir``."""
        return cls(*(f"{work_dir}/{name}" for name in cls._fields))


def run(
    spark: SparkSession,
    input_path: str,
    work_dir: str,
    stop_words_path: str | None = None,
    rules: SamplingRules = DEFAULT_RULES,
    limits: LengthLimits = DEFAULT_LIMITS,
) -> dict[str, dict[str, Any]]:
    """Sample, preprocess and vectorize into the ``StageFolders``, and return the reports of the stages that ran.

    A stage is skipped if it already completed with the same export and settings. Partial or stale output is
    overwritten.
    """
    stage_dirs = StageFolders.inside(work_dir)
    stages: list[tuple[str, str, Any, Callable[[], dict[str, Any]]]] = [
        (
            "sample",
            stage_dirs.sample,
            rules,
            lambda: sample.run(spark, input_path, stage_dirs.sample, rules),
        ),
        (
            "preprocess",
            stage_dirs.preprocessed,
            limits,
            lambda: preprocess.run(
                spark, stage_dirs.sample, stage_dirs.preprocessed, limits
            ),
        ),
        (
            "vectorize",
            stage_dirs.book_vectors,
            sorted(load_stop_words(spark, stop_words_path)),
            lambda: vectorize.run(
                spark, stage_dirs.preprocessed, stage_dirs.book_vectors, stop_words_path
            ),
        ),
    ]
    reports = {}
    lineage = [filesystem.fingerprint(spark, input_path)]
    for name, output_dir, stage_settings, run_stage in stages:
        lineage.append(stage_settings)
        if not filesystem.exists(
            spark, _success_marker_path(spark, output_dir, lineage)
        ):
            reports[name] = run_stage()
            filesystem.write_text(
                spark, _success_marker_path(spark, output_dir, lineage), ""
            )
    return reports


def _success_marker_path(spark: SparkSession, output_dir: str, lineage: list) -> str:
    """Return the path of a stage's empty success marker, named with a hash of its lineage and output size."""
    digest = hashlib.sha256(
        repr((lineage, filesystem.total_size(spark, output_dir))).encode()
    ).hexdigest()
    return f"{output_dir}/_FINISHED_{digest[:32]}"
