"""Stored derived tables are rebuilt when their input files change, and reused otherwise."""

import pyarrow as pa
import pyarrow.parquet as pq

from pixaudit.sources.stored import stored_table


def test_rebuild_on_changed_input(spark, tmp_path):
    src = tmp_path / "t.parquet"
    src.mkdir()
    pq.write_table(pa.table({"x": [1, 2, 3]}), src / "part-0.parquet")
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(str(src)).groupBy().count()

    assert stored_table(spark, f"count-{tmp_path.name}", [str(src)], build).first()[0] == 3
    assert stored_table(spark, f"count-{tmp_path.name}", [str(src)], build).first()[0] == 3
    assert len(builds) == 1
    pq.write_table(pa.table({"x": [4]}), src / "part-1.parquet")
    assert stored_table(spark, f"count-{tmp_path.name}", [str(src)], build).first()[0] == 4
    assert len(builds) == 2
