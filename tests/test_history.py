"""One borrower followed through the panel, repayments and history features,
plus dirty rows that must be ignored."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from creditcast.operators.repayment import instalment_schedule, monthly_repayments
from creditcast.plans.training import history_panel, training_table
from tests.helpers import sources

MONTHS = [date(2016, m, 1) for m in (8, 9, 10, 11)]


def _one_borrower(spark, totals=()):
    """A made-up borrower for the test (user 1) and a user with only NULL attributes."""
    return sources(
        spark,
        users=[(1, 25, 1, date(2015, 12, 20), 500.0), (2, None, None, None, None)],
        loans=[
            (1, "2016-08-10 10:00:00", 300.0, 3),
            (1, "2016-09-03 09:00:00", 600.0, 6),
            (1, "2016-09-20", 120.0, 1),
            (1, "2016-11-05 12:00:00", 240.0, 12),
            # rows that must be ignored: bad time, out of window, unknown user
            (1, "2016-13-01 00:00:00", 999.0, 3),
            (1, "2016-12-02 00:00:00", 999.0, 3),
            (99, "2016-08-10 10:00:00", 999.0, 3),
        ],
        totals=list(totals),
    )


def _by_month(df, uid=1):
    return {r["month"]: r for r in df.where(F.col("uid") == uid).collect()}


def test_one_borrower_history(spark):
    panel = _by_month(history_panel(_one_borrower(spark)))
    col = lambda c: [panel[m][c] for m in MONTHS]
    assert col("loan_amount") == pytest.approx([300, 720, 0, 240])
    assert col("loan_count") == [1, 2, 0, 1]
    assert col("plannum") == [3, 7, 0, 12]
    assert col("loan_amount_median") == pytest.approx([300, 360, 0, 240])
    assert col("plannum_median") == [3, 3.5, 0, 12]
    assert col("pln") == [3, 1, 0, 12]
    assert col("lmp_pay") == pytest.approx([0, 100, 320, 200])
    assert col("lmp_reste") == pytest.approx([300, 920, 600, 640])
    assert col("loan_amount_cum") == pytest.approx([180, 300, 1020, 1020])
    assert col("limit_get_promoted") == [0, 1, 0, 0]
    assert col("limit_get_promoted_ever") == [0, 1, 1, 1]
    assert col("ever_first_month") == [0, 0, 0, 0]
    assert col("target")[:3] == pytest.approx([720, 0, 240]) and col("target")[3] is None
    assert col("actived_months") == [8, 9, 10, 11]
    assert col("lm_per_loan") == pytest.approx([300, 360, 0, 240])


def test_reported_total_overrides_last_month_only(spark):
    panel = _by_month(history_panel(_one_borrower(spark, totals=[(1, "2016-11", 900.0), (2, "2016-11", 50.0)])))
    assert panel[MONTHS[3]]["loan_amount"] == pytest.approx(900)
    assert panel[MONTHS[2]]["target"] == pytest.approx(900)
    assert panel[MONTHS[3]]["limit_get_promoted"] == 1
    assert panel[MONTHS[3]]["loan_count"] == 1 and panel[MONTHS[3]]["lmp_pay"] == pytest.approx(200)
    other = _by_month(history_panel(_one_borrower(spark, totals=[(2, "2016-11", 50.0)])), uid=2)
    assert other[MONTHS[3]]["loan_amount"] == 0


def test_schedule_balance_identity(spark, sf001):
    from creditcast.sources.tables import read_table

    loans = read_table(spark, sf001, "loans")
    pay = {(r["uid"], r["month"]): r for r in monthly_repayments(loans).collect()}
    new = {
        (r["uid"], r["month"]): r["a"]
        for r in instalment_schedule(loans).where("k = 0").groupBy("uid", "month").agg(F.sum("loan_amount").alias("a")).collect()
    }
    for (uid, m), r in pay.items():
        if m == MONTHS[0]:
            continue
        prev = pay.get((uid, date(m.year, m.month - 1, 1)))
        before = prev["lmp_reste"] if prev else 0.0
        assert before - r["lmp_pay"] + new.get((uid, m), 0.0) == pytest.approx(r["lmp_reste"], abs=1e-6)


def test_schedule_worked_example(spark):
    src = _one_borrower(spark)
    rows = instalment_schedule(src.loans.where("plannum = 3 and uid = 1")).orderBy("k").collect()
    assert [r["lmp_pay"] for r in rows] == pytest.approx([0, 100, 100, 100])
    assert [r["lmp_reste"] for r in rows] == pytest.approx([300, 200, 100, 0])


def test_training_table_has_185_columns_and_every_user_month(spark, sf0001):
    from creditcast.sources.tables import read_sources

    table = training_table(read_sources(spark, sf0001))
    assert len(table.columns) == 185
    users = read_sources(spark, sf0001).users.count()
    assert table.count() == 4 * users
    assert table.select("uid", "month").distinct().count() == 4 * users


def test_net_amount_and_category_breadth(spark):
    from creditcast.operators.behaviour import category_breadth
    from creditcast.operators.events import purchase_net

    # Made-up purchases for the test.
    src = sources(
        spark,
        users=[(1, 30, 2, date(2016, 1, 5), 1000.0)],
        purchases=[
            (1, "2016-08-02 10:00:00", 10.0, 3, 1, 5.0),
            (1, "2016-08-03 10:00:00", None, 3, 9, 5.0),
            (1, "2016-09-02 10:00:00", 10.0, 2, 1, 0.0),
            (1, "2016-09-04 10:00:00", 10.0, 0, 2, 0.0),
            (1, "2016-09-05 10:00:00", 10.0, 5, 3, 0.0),
            (1, "2016-09-06 10:00:00", 10.0, None, 4, 0.0),
        ],
    )
    nets = [round(r["net"], 9) for r in purchase_net(src.purchases).orderBy("buy_time").collect()]
    assert nets[:2] == [25.0, 0.0]
    got = {r["month"]: r["cat_counts"] for r in category_breadth(src.users, src.purchases).collect()}
    assert got[MONTHS[1]] == 2 and got[MONTHS[0]] == 2 and got[MONTHS[2]] == 0


def test_funnel_profile_drops_activity_of_users_without_purchases(spark):
    from creditcast.plans.profile import funnel_profile

    # Made-up user with loans and clicks but no purchase.
    src = sources(
        spark,
        users=[(1, 30, 2, date(2016, 1, 5), 1000.0)],
        loans=[(1, "2016-08-02 10:00:00", 100.0, 3)],
        clicks=[(1, "2016-08-02 10:00:00", 1, 2)],
    )
    row = funnel_profile(src).first().asDict()
    activity = [k for k in row if k not in ("uid", "age", "sex", "active_date", "limit")]
    assert activity and all(row[k] is None for k in activity)


def test_features_without_look_ahead_ignore_later_events(spark):
    base = _one_borrower(spark)
    later = sources(
        spark,
        users=[(1, 25, 1, date(2015, 12, 20), 500.0), (2, None, None, None, None)],
        loans=[
            (1, "2016-08-10 10:00:00", 300.0, 3),
            (1, "2016-09-03 09:00:00", 600.0, 6),
            (1, "2016-09-20", 120.0, 1),
            (1, "2016-11-05 12:00:00", 240.0, 12),
            (1, "2016-11-25 12:00:00", 5000.0, 6),
        ],
    )
    skip = {"target", "consume_counts_sum", "consume_amounts_sum", "click_counts_sum"}
    a = _by_month(history_panel(base, look_ahead=False))
    b = _by_month(history_panel(later, look_ahead=False))
    for m in MONTHS[:3]:
        for col in a[m].asDict():
            if col not in skip:
                assert a[m][col] == b[m][col], (m, col)
    assert a[MONTHS[2]]["target"] != b[MONTHS[2]]["target"]


def test_reported_total_needs_a_parsed_loan_in_any_month(spark):
    from creditcast.operators.panel import reconciled_last_month

    # Made-up users for the test: 1 borrowed only in August, 2 never borrowed,
    # 3 has only a loan whose time does not parse.
    src = sources(
        spark,
        users=[(1, 30, 1, date(2016, 1, 1), 900.0), (2, 30, 1, date(2016, 1, 1), 900.0), (3, 30, 1, date(2016, 1, 1), 900.0)],
        loans=[(1, "2016-08-15 10:00:00", 200.0, 1), (3, "not a time", 50.0, 1)],
        totals=[(1, "2016-11", 700.0), (2, "2016-11", 400.0), (3, "2016-11", 300.0), (1, None, None)],
    )
    got = {r["uid"]: r for r in reconciled_last_month(src).collect()}
    assert got[1]["overridden"] and got[1]["loan_amount"] == pytest.approx(700.0) and got[1]["summed"] == 0
    assert not got[2]["overridden"] and got[2]["loan_amount"] == 0
    assert not got[3]["overridden"] and got[3]["loan_amount"] == 0
    panel = _by_month(history_panel(src))
    assert panel[MONTHS[3]]["loan_amount"] == pytest.approx(700.0)
    assert panel[MONTHS[2]]["target"] == pytest.approx(700.0)
