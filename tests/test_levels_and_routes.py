"""Activity levels with a broken reading, and the number of files that routed writes make."""

import glob

from pyspark.sql import functions as F

from tremor.operators.files import write_routed


def test_small_routes_get_few_files(spark, tmp_path):
    """Forty input tasks hold rows of every participant, who still get a file or two each."""
    rows = spark.range(0, 4000, 1, 40).select((F.col("id") % 10).cast("string").alias("pid"), "id")
    write_routed(rows, str(tmp_path / "out"))
    for route in range(10):
        assert 1 <= len(glob.glob(str(tmp_path / "out" / f"route={route}" / "part-*"))) <= 2
