from datetime import datetime

from sensorlens.plans.validation import validate_readings
from tests.support.awkward import make_panel_readings
from tests.support.compare import assert_same_rows
from tests.support.tables import write_table


def test_writes_both_output_partitions_without_a_sort(spark, tmp_path):
    valid_rows = make_panel_readings("PV00000001", datetime(2024, 2, 23), 4, 0)
    path = write_table(
        tmp_path,
        "panel_readings",
        [
            row
            for valid_row in valid_rows
            for row in (valid_row, (None, *valid_row[1:]))
        ],
    )
    report = validate_readings(spark, path, str(tmp_path / "validated"))
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_same_rows(report, [("ok", 4, 1, 0), ("no_device", 4, 0, 0)])
