"""Shuffle narrow rows between Arrow tasks as compressed IPC packets, which are much smaller than Spark rows."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

PACKET_SCHEMA = "bundle int, packet binary"
_ZSTD_LEVEL = 5


def serialize_packets(tables: Iterable[tuple[int, pa.Table]]) -> pa.Table:
    """Serialize each (bundle ID, table) pair to a `PACKET_SCHEMA` row holding a zstd-compressed Arrow IPC stream."""
    bundle_ids, packets = [], []
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", _ZSTD_LEVEL), use_threads=False
    )
    for bundle_id, table in tables:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table)
        bundle_ids.append(bundle_id)
        packets.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "bundle": pa.array(bundle_ids, pa.int32()),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def apply_to_bundles(
    packets: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, n_tasks: int
) -> DataFrame:
    """Group packets by bundle, deserialize them, and apply `func` to each bundle's combined table."""

    def deserialize_and_apply(bundle: pa.Table) -> pa.Table:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        tables = [
            pa.ipc.open_stream(packet.as_buffer(), options=options).read_all()
            for packet in bundle["packet"]
        ]
        return func(pa.concat_tables(tables).combine_chunks())

    return (
        packets.repartition(n_tasks, "bundle")
        .groupBy("bundle")
        .applyInArrow(deserialize_and_apply, schema)
    )
