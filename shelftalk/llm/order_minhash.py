"""Order MinHash: locality-sensitive hashing for the edit distance between texts (Marçais et al., 2019).

Plain MinHash treats a text as a set of k-mers, so it cannot detect reordering or repetition. Here each k-mer is tagged
with its occurrence number, each signature slot selects the few smallest tagged k-mers under its own hash function,
and the slot's value is the hash of those k-mers in text order.

The per-slot hash functions are rotations of one hash. Each still orders the k-mers uniformly at random, but a single
sort serves all slots. Only row-level built-in expressions are used, so there is no shuffle and no Python UDF.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftalk.functions.arrays import constant_array, lower_bound
from shelftalk.functions.evaluation import let
from shelftalk.llm.documents import WORD, null_to_empty

CHAR_PATTERN = r"(?s)."

# Each k-mer is packed into one bigint: its hash (the sort key) in the high half and its text position in the low half.
_HALF_BITS = 32
_LOW_MASK = 2**_HALF_BITS - 1
_HIGH_MASK = ~_LOW_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``n_slots`` values, each hashing ``tuple_size`` k-mers of ``k`` tokens matching ``unit``.

    One k-mer ends at every token, so the leading k-mers are shorter and a text of any length has a signature. Null,
    empty and blank texts share one signature. Runs in O(n log n) for n tokens, even on highly repetitive text.
    """

    k: int = 5
    tuple_size: int = 2
    n_slots: int = 64
    unit: str = WORD
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.n_slots) < 1:
            raise ValueError("k, tuple_size and n_slots must be at least 1.")

    def signature(self, text: Column | str) -> Column:
        """Return the signature of the full text as an array of integers."""
        matches = F.regexp_extract_all(null_to_empty(text), F.lit(self.unit), 0)
        tokens = let(
            matches,
            lambda tokens: F.when(F.size(tokens) > 0, tokens).otherwise(
                F.array(F.lit(""))
            ),
        )
        return let(let(let(tokens, self._kmers), self._number_occurrences), self._slots)

    def _kmers(self, tokens: Column) -> Column:
        """Return all packed k-mers, sorted so that duplicates are adjacent and in text order."""

        def pack_kmer(last_token: Column, position: Column) -> Column:
            preceding = (
                F.get(tokens, position - lag) for lag in range(self.k - 1, 0, -1)
            )
            return (
                F.xxhash64(*preceding, last_token)
                .bitwiseAND(_HIGH_MASK)
                .bitwiseOR(position)
            )

        return F.sort_array(F.transform(tokens, pack_kmer))

    def _number_occurrences(self, kmers: Column) -> Column:
        """Rehash each k-mer with its zero-based occurrence number and sort by the new hash."""

        def rehash(kmer: Column, index: Column) -> Column:
            kmer_hash = kmer.bitwiseAND(_HIGH_MASK)
            is_duplicate = F.get(kmers, index - 1) >= kmer_hash
            occurrence = F.when(
                is_duplicate, index - lower_bound(kmers, kmer_hash)
            ).otherwise(0)
            return (
                F.xxhash64(F.lit(self.seed), kmer_hash, occurrence)
                .bitwiseAND(_HIGH_MASK)
                .bitwiseOR(kmer.bitwiseAND(_LOW_MASK))
            )

        return F.sort_array(F.transform(kmers, rehash))

    def _slots(self, kmers: Column) -> Column:
        """Compute each slot from its smallest k-mers: the first ones from its hash offset onward, wrapping around."""

        def hash_in_text_order(start: Column) -> Column:
            smallest = F.array(
                *(kmers[(start + i) % F.size(kmers)] for i in range(self.tuple_size))
            )
            by_position = F.sort_array(F.transform(smallest, _swap_halves))
            return F.hash(
                F.transform(by_position, lambda kmer: kmer.bitwiseAND(_LOW_MASK))
            )

        hash_offsets = constant_array(
            slot * 2**64 // self.n_slots - 2**63 for slot in range(self.n_slots)
        )
        return F.transform(
            F.transform(hash_offsets, lambda offset: lower_bound(kmers, offset)),
            hash_in_text_order,
        )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two signatures: 1 for identical texts and about 0 for unrelated ones."""
    matches = F.zip_with(left, right, lambda a, b: a == b)
    return F.size(F.array_remove(matches, False)) / F.size(left)


def to_hex(signature: Column | str) -> Column:
    """Format a signature as a lowercase hex string, eight digits per slot."""
    return F.lower(
        F.array_join(
            F.transform(
                signature,
                lambda slot: F.lpad(F.hex(slot.bitwiseAND(_LOW_MASK)), 8, "0"),
            ),
            "",
        )
    )


def _swap_halves(kmer: Column) -> Column:
    return F.shiftleft(kmer, _HALF_BITS).bitwiseOR(
        F.shiftrightunsigned(kmer, _HALF_BITS)
    )
