import datetime as dt

from builders import bars_df
from candlewick.operators.screens import crossover_trades
from candlewick.operators.weekly import weekly_indicators


def test_week_takes_first_open_and_last_close_and_crosses_the_year(spark):
    # Monday 2019-12-30 to Friday 2020-01-03, then one day of the next week.
    day = dt.date
    rows = [("A", day(2019, 12, 30), None, 12.0, 9.0, 10.0, 5.0), ("A", day(2020, 1, 2), 11.0, 15.0, 10.0, 14.0, 7.0),
            ("A", day(2020, 1, 3), 13.0, 13.0, None, None, None), ("A", day(2020, 1, 6), 20.0, 22.0, 19.0, 21.0, 1.0)]
    first, second = weekly_indicators(bars_df(spark, rows)).orderBy("week").collect()
    assert first[:8] == ("A", day(2019, 12, 30), 3, 11.0, 15.0, 9.0, 14.0, 12.0)
    assert (second["week"], second["sma_10"], second["daily_percentage"]) == (day(2020, 1, 6), 17.5, 50.0)


def test_trades_fill_at_the_next_open_and_may_stay_open(spark):
    # Made-up averages: below, above (buy next day), equal (no change), below (sell next day), above (buy next day).
    averages = [(1.0, 2.0), (3.0, 2.0), (2.0, 2.0), (1.0, 2.0), (3.0, 2.0), (3.0, 2.0)]
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(k) for k in range(len(averages))]
    rows = [("A", d, a, b, 10.0 + k) for k, (d, (a, b)) in enumerate(zip(days, averages))]
    table = spark.createDataFrame(rows, "ticker string, date date, sma_10 double, sma_50 double, open double")
    trades = [tuple(r) for r in crossover_trades(table).orderBy("entry_date").collect()]
    assert trades == [("A", days[2], 12.0, days[4], 14.0, 14.0 / 12.0 - 1), ("A", days[5], 15.0, None, None, None)]
