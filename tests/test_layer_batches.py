"""Shapes pass through Python few at a time."""

import pyarrow as pa

from tessera.sources import layers as L


def test_shapes_are_parsed_and_exported_few_at_a_time():
    n = 1000
    shapes = pa.record_batch({"shape_id": list(range(n)), "layer": ["poi"] * n, "srid": pa.array([None] * n, pa.int32()),
                              "wkt": [f"POINT ({k} 1)" for k in range(n)], "wkb": pa.array([None] * n, pa.binary())})
    parsed = list(L._parse_batches([shapes]))
    assert max(b.num_rows for b in parsed) <= 256
    whole = pa.Table.from_batches(parsed).combine_chunks().to_batches()
    written = list(L._export_batches(whole))
    assert max(b.num_rows for b in written) <= 256
    assert [k for b in written for k in b["shape_id"].to_pylist()] == list(range(n))
