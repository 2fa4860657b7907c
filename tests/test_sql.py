"""Spark SQL over the registered tables agrees with the DataFrame reports."""

from pixaudit.plans import audit
from pixaudit.sources.sql import run_sql


def test_split_counts_by_sql(spark, small):
    q = """
        SELECT split, count(*) AS total_images,
               count_if(label = 1) AS pneumonia_images
        FROM image_metadata GROUP BY split
    """
    got = {r["split"]: (r["total_images"], r["pneumonia_images"]) for r in run_sql(spark, small, q).collect()}
    ref = {r["split"]: (r["total_images"], r["pneumonia_images"])
           for r in audit.split_summary(spark, small).collect() if r["split"] != "all"}
    assert got == ref


def test_sql_file(spark, small, tmp_path):
    f = tmp_path / "q.sql"
    f.write_text("SELECT count(*) AS n FROM image_records;")
    assert run_sql(spark, small, str(f)).first()["n"] > 0
