import datetime as dt
import hashlib

from tests.helpers import landed, monthly, registry
from tidemark.operators import revisions, vintages

LABOR = [("UNRATE", "m", "labor")]
EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1)
CUTOFF = "2024-04-01 00:00:00"


def brute_force_hash(pairs):
    """The canonical text built in plain Python: header, sorted lines, SHA-256."""
    lines = sorted(f"{d},{'' if v is None else '%.14e' % v}\n" for d, v in pairs)
    return hashlib.sha256(("date,value\n" + "".join(lines)).encode()).hexdigest()


def snapshots(spark, current_vals, prior_vals, extra=()):
    rows = [("UNRATE", r[1], r[2], r[3], "9999-12-31", LATE) for r in monthly("UNRATE", current_vals)]
    rows += [("UNRATE", r[1], r[2], r[3], "9999-12-31", EARLY) for r in monthly("UNRATE", prior_vals)]
    rows += list(extra)
    return vintages.snapshot_pairs(landed(spark, rows), registry(spark, LABOR), CUTOFF)


def test_identical_snapshots(spark):
    row = revisions.summarize_revisions(snapshots(spark, [12.0, 15.0], [12.0, 15.0])).first()
    assert (row["revision_count"], row["max_absolute_change"], row["details"]) == (0, 0.0, [])


def test_one_revision(spark):
    row = revisions.summarize_revisions(snapshots(spark, [12.0, 15.5, 11.0], [12.0, 15.0, 11.0])).first()
    assert row["revision_count"] == 1 and abs(row["max_absolute_change"] - 0.5) < 1e-9
    assert row["details"][0]["date"] == dt.date(2020, 2, 1)


def test_details_are_the_ten_earliest(spark):
    prior = [float(i) for i in range(14)]
    current = [float(i) + 0.5 for i in range(12)] + [12.0, None, 99.0]
    pairs = snapshots(spark, current, prior)
    row = revisions.summarize_revisions(pairs).first()
    assert row["revision_count"] == 12
    assert [d["date"] for d in row["details"]] == [dt.date(2020 + (i // 12), i % 12 + 1, 1) for i in range(10)]
    assert revisions.revised_values(pairs).count() == 12
