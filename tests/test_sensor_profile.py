"""The staged profiles of the sensor table account for every row."""

from footfall.jobs import profiles
from footfall.plans.staging import Staging
from footfall.sources import tables


def test_side_tables_count_every_row(spark, odd, tmp_path):
    staging = Staging(spark, str(tmp_path))
    summary = {r["column_name"]: r for r in profiles.profile_sensor_locations(spark, odd, staging).collect()}
    rows = tables.sensor_locations(spark, odd).count()
    bins = {}
    for r in staging.table("profile_sensor_histogram").collect():
        assert 1 <= r["bin"] <= 10
        bins[r["column_name"]] = bins.get(r["column_name"], 0) + r["count"]
    assert bins == {c: rows - summary[c]["n_missing"] for c in profiles.SENSOR_NUMBERS}
    assert staging.table("profile_sensor_values").where("column_name = 'status'").agg({"count": "sum"}).first()[0] == rows
    assert staging.table("profile_sensor_missing_patterns").agg({"count": "sum"}).first()[0] == rows
    for name in ("common_values", "extreme_values", "interactions", "correlation", "missing_distance"):
        assert staging.table(f"profile_sensor_{name}").count() > 0
