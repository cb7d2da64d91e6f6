"""Settings that the jobs give to a session."""

from footfall.session import READING_PARTS
from footfall.sources import tables


def test_readings_come_in_small_parts_unless_the_session_has_sizes(spark, sf001):
    plain, own = spark.newSession(), spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", "77m")
    for session in (plain, own):
        tables.hourly_counts(session, sf001)
    assert {key: plain.conf.get(key) for key in READING_PARTS} == READING_PARTS
    assert own.conf.get("spark.sql.files.maxPartitionBytes") == "77m"
