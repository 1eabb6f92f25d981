"""Later extracts merge into stored keyed tables; a lookup reads one bucket."""

from pyspark.sql import functions as F

from starmart.jobs import serving
from starmart.plans.serving import play_extract
from starmart.session import work_dir
from starmart.sources.inputs import Inputs


def test_lookup_reads_one_bucket(spark, small_dir):
    location = work_dir(spark, "keyed_lookup_test")
    serving.merge_extract(play_extract(Inputs(spark, small_dir).csv_log_rows), location, buckets=16)
    for name, key in (("session_item", ["sessionId"]), ("user_session", ["userId", "sessionId"]), ("song_listener", ["song"])):
        table = serving.stored_table(spark, location, name)
        row = table.dropna(subset=key).orderBy(*key).first()
        values = {c: row[c] for c in key}
        found = serving.lookup(spark, location, name, **values)
        match = F.lit(True)
        for c, value in values.items():
            match &= F.col(c) == F.lit(value)
        assert sorted(map(str, found.collect())) == sorted(map(str, table.where(match).collect())) != []
        assert len({f.split("bucket_of_16=")[1].split("/")[0] for f in found.inputFiles()}) == 1
