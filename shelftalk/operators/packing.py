"""Serialize row batches as binary values, for numeric routines that read the same rows repeatedly."""

import pyarrow as pa


def serialize_rows(table: pa.Table) -> bytes:
    """Serialize a table to Arrow IPC bytes for a binary column, which Spark transfers without per-row overhead."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_rows(payload: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize the output of ``serialize_rows``, which must contain at least one row."""
    return pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
