"""Row-by-row loads, daily batches, merged accounts and harmonised codes."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bazaarflow import jobs
from bazaarflow.functions.columns import lower_rtrim
from bazaarflow.operators import harmonise, intake, integrity
from bazaarflow.plans.admission import admit_in_order
from bazaarflow.plans.storage import fresh_folder, read_published
from bazaarflow.sources.reader import Tables, read_tables
from bazaarflow.sources.schemas import OPERATIONAL, SPECS
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

FOLDERS = pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])


def utf16(text):
    return len(text.encode("utf-16-le")) // 2


CHECKS = {"price": lambda v: v >= 0, "stock_qty": lambda v: v >= 0, "quantity": lambda v: v > 0, "rating": lambda v: 1 <= v <= 5}


def breaks_a_rule(spec, row):
    checked = {c.column for c in spec.checks}
    return (
        any(row[c] is None for c in spec.not_null)
        or any(row[c] is not None and not CHECKS[c](row[c]) for c in checked)
        or any(row[c] is not None and utf16(row[c]) > n for c, n in spec.length_limits)
    )


def load_one_by_one(t):
    """Rejected rows per (table, key), inserting one row after another."""
    accepted, rejected = {}, Counter()
    for spec in OPERATIONAL:
        rows = [r.asDict() for r in t[spec.name].collect()]
        rows.sort(key=lambda r: [(r[k] is not None, r[k]) for k in spec.key])
        keys, held = set(), {c: set() for c in spec.unique}
        for row in rows:
            key = tuple(row[k] for k in spec.key)
            orphan = any(row[r.column] is not None and (row[r.column],) not in accepted[r.parent] for r in spec.references)
            if breaks_a_rule(spec, row) or orphan or key in keys or any(row[c] in held[c] for c in spec.unique):
                rejected[spec.name, None if None in key else ",".join(map(str, key))] += 1
                continue
            keys.add(key)
            for column, values in held.items():
                values.add(row[column])
        accepted[spec.name] = keys
    return rejected


@FOLDERS
def test_valid_rows_are_those_of_a_loop_and_pass_all_audits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = fresh_folder(spark, "test-valid-rows")
    got = jobs.load_valid_rows(spark, data_dir, out_dir=out)
    t = read_tables(spark, data_dir)
    rejected = load_one_by_one(t)
    assert {(r.table_name, r.row_key): r.rejected_rows for r in got.collect()} == rejected
    written = read_published(spark, out)
    assert integrity.audit_integrity(Tables(spark, None, written)).count() == 0
    for spec in OPERATIONAL:
        assert written[spec.name].schema == spec.schema
        refused = sum(n for (table, _), n in rejected.items() if table == spec.name)
        assert written[spec.name].count() == t[spec.name].count() - refused
        reasons = written[f"rejected_{spec.name}"]
        assert (reasons.agg(F.sum("_copies")).first()[0] or 0) == refused
        assert reasons.filter(F.size("_rules") == 0).count() == 0


def test_references_are_judged_without_moving_the_rows(spark, sf_dir, capsys):
    t = read_tables(spark, sf_dir)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")  # less than the keys of all orders
    try:
        intake._with_rules(t.order_lines, SPECS["order_lines"], t).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "hashpartitioning" not in capsys.readouterr().out


def test_a_rejected_row_frees_its_values(spark):
    # Made-up claims: 2 loses to 1, so 3 gets what 2 wanted, and 4 loses to 3.
    claims = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (5, "d"), (5, "d")]
    got = admit_in_order(spark.createDataFrame(claims, "claimant int, value string")).collect()
    assert {tuple(r) for r in got} == {(1, None), (2, "a"), (3, None), (4, "c"), (5, None)}
    assert len(got) == 5


def test_admission_matches_a_loop(spark):
    draw = random.Random(4)
    claims = [(draw.randrange(300), draw.randrange(250)) for _ in range(600)]
    wanted = {}
    for claimant, value in claims:
        wanted.setdefault(claimant, set()).add(value)
    held, admitted = set(), set()
    for claimant in sorted(wanted):
        if not wanted[claimant] & held:
            held |= wanted[claimant]
            admitted.add(claimant)
    got = admit_in_order(spark.createDataFrame(claims, "claimant int, value int")).collect()
    assert {r.claimant for r in got} == set(wanted)
    assert {r.claimant for r in got if r.blocked_by is None} == admitted
    assert all(r.blocked_by in wanted[r.claimant] & held for r in got if r.blocked_by is not None)


@FOLDERS
def test_daily_batches_match_a_loop_over_days(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    shoppers = [r.asDict() for r in read_tables(spark, data_dir).shoppers.collect()]
    stored = [r for r in shoppers if r["registration_date"] and str(r["registration_date"]) < "2025"]
    days = {}
    for row in shoppers:
        if row not in stored:
            days.setdefault(row["registration_date"] and row["registration_date"].date(), []).append(row)
    emails, accepted = {r["email"] for r in stored}, []
    for day in sorted(days, key=str):
        own = [r["email"] for r in days[day]]
        if not any(breaks_a_rule(SPECS["shoppers"], r) for r in days[day]) and len(set(own)) == len(own) and not emails & set(own):
            emails |= set(own)
            accepted += days[day]
    top = max(r["user_id"] for r in stored)
    accepted.sort(key=lambda r: (r["registration_date"], r["user_id"]))
    new_ids = {r["user_id"]: top + i for i, r in enumerate(accepted, 1)}
    want = Counter((r["user_id"], r["user_id"] in new_ids, new_ids.get(r["user_id"])) for rows in days.values() for r in rows)

    out = fresh_folder(spark, "test-daily-batches")
    assert Counter(map(tuple, jobs.append_rows(spark, data_dir, out_dir=out).collect())) == want
    assert 0 < len(accepted) < sum(map(len, days.values()))
    written = Counter(map(tuple, read_published(spark, out)["shoppers"].collect()))
    appended = [tuple({**r, "user_id": new_ids[r["user_id"]]}.values()) for r in accepted]
    assert written == Counter([tuple(r.values()) for r in stored] + appended)


@FOLDERS
def test_codes_get_one_spelling_each(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    out = fresh_folder(spark, "test-codes")
    got = jobs.harmonise_text_codes(spark, data_dir, out_dir=out)
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, harmonise.HARMONISE_TEXT_CODES_SQL))
    t, written = read_tables(spark, data_dir), read_published(spark, out)
    for name, columns in harmonise.CODE_COLUMNS.items():
        assert written[name].schema == t[name].schema
        others = [c for c in t[name].columns if c not in columns]
        codes = [lower_rtrim(F.col(c)) for c in columns]
        assert_same_rows(rows_of_spark(written[name].select(*others, *codes)), rows_of_spark(t[name].select(*others, *codes)))
        for column in columns:
            spellings = [r[0] for r in written[name].select(column).dropna().distinct().collect()]
            assert len({s.lower().rstrip(" ") for s in spellings}) == len(spellings)


@FOLDERS
def test_merged_accounts_leave_nothing_behind(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    out = fresh_folder(spark, "test-merge")
    got = jobs.merge_duplicate_shoppers(spark, data_dir, out_dir=out).collect()
    assert_same_rows([tuple(r) for r in got], rows_of_duck(con, harmonise.MERGE_DUPLICATE_SHOPPERS_SQL))
    t, written = read_tables(spark, data_dir), read_published(spark, out)
    kept = {r.user_id: r.kept_user_id for r in got}
    assert integrity.duplicate_emails_ignoring_case(Tables(spark, None, written)).count() == 0
    for name in ("shop_orders", "reviews", "order_requests"):
        want = Counter(tuple({**r.asDict(), "user_id": kept.get(r.user_id, r.user_id)}.values()) for r in t[name].collect())
        assert Counter(map(tuple, written[name].collect())) == want
    # Cart lines keep their shopper, or the one that took over, and kept accounts have one cart.
    owner, new_owner = ({r.cart_id: r.user_id for r in x["carts"].collect()} for x in (t, written))
    lines = {r.cart_item_id: r for r in written["cart_lines"].collect()}
    for line in t.cart_lines.collect():
        user = owner.get(line.cart_id)
        assert new_owner.get(lines[line.cart_item_id].cart_id) == kept.get(user, user)
        assert lines[line.cart_item_id].product_id == line.product_id
    carts = Counter(new_owner.values())
    assert all(carts[user] <= 1 for user in kept.values()) and not carts.keys() & kept.keys()
    assert sum(n for user, n in carts.items() if user not in kept.values()) == sum(
        1 for user in owner.values() if user not in kept and user not in kept.values()
    )
