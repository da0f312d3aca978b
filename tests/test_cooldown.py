from pyspark.sql import functions as F
from pulselake.operators.reports import filter_top_percentile_alerts
from pulselake.sources.schemas import ALERTS
from tests.support import make_alert, column, make_df

ALERTS_WITH_TICK_DDL = f"{ALERTS.ddl}, tick bigint"


def test_percentile_filter_keeps_top_alert_and_all_ties(spark):
    rising_alerts = [make_alert(f"rising {n}", n, score=float(n)) for n in range(20)]
    tied_alerts = [
        make_alert(f"level {n}", n, method=None, score=-0.1) for n in range(20)
    ]
    top_alerts_df = filter_top_percentile_alerts(
        make_df(spark, ALERTS, rising_alerts + tied_alerts)
    )
    assert column(
        top_alerts_df.filter("method IS NOT NULL").withColumn(
            "at", F.round("threshold", 9)
        ),
        "at",
        "score",
    ) == [18.62]
    assert top_alerts_df.filter("method IS NULL").count() == 20
