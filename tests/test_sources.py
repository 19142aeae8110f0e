"""Table readers: explicit schemas, small single-file tables spread over several partitions."""

from farpoint.sources.tables import SCHEMAS, read_table


def test_every_table_reads_with_its_schema(spark, sf0001):
    for name, schema in SCHEMAS.items():
        df = read_table(spark, sf0001, name)
        assert df.schema == schema
        assert df.count() > 0


def test_single_file_tables_are_spread_over_the_cores(spark, sf0001):
    df = read_table(spark, sf0001, "points")
    assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
