import time

from buslag.session import materialize


def test_materialized_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        blocks = disk.getAllBlocks()
        return {name for k in range(blocks.size()) if (name := blocks.apply(k).name()).startswith("shuffle_")}

    before = shuffles()
    table = spark.range(1000).repartition(4, "id")  # still referred to, so no garbage collection frees its files
    stored = materialize(table)
    until = time.time() + 20
    while shuffles() - before and time.time() < until:  # files are deleted in the background
        time.sleep(0.2)
    assert not shuffles() - before
    assert stored.count() == table.count() == 1000
