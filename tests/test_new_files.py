"""Cleaning of new files only, compared with cleaning every file again."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from carepulse.operators import cleaning
from carepulse.plans import build
from carepulse.plans.new_files import CleanedFeeds
from carepulse.sources.feeds import FeedSet
from carepulse.sources.storage import VersionedDataset, new_run_dir

FULL = {"members": cleaning.MEMBER_OUTPUT, "visits": cleaning.VISIT_OUTPUT, "transactions": cleaning.TRANSACTION_OUTPUT}


def rows(df, columns):
    """Rows with their numbers; texts make NaN equal to itself."""
    return Counter(str(tuple(r)) for r in df.select(*[c for c in columns if c != "load_time"]).collect())


def assert_as_cleaned_again(cleaned, feeds):
    again = {"members": build.cleaned_members(feeds), "visits": build.cleaned_visits(feeds), "transactions": build.cleaned_transactions(feeds)}
    for name, columns in FULL.items():
        assert rows(getattr(cleaned, name)(), columns) == rows(again[name], columns), name


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_every_run_equals_cleaning_all_files(spark, request, tables):
    feeds = FeedSet.from_directory(spark, request.getfixturevalue(tables))
    root = new_run_dir(spark, "new-files-test")
    times = [r[0] for r in feeds.manifest.select("landed_at").distinct().orderBy("landed_at").collect()]
    for time in (times[len(times) // 2], times[-1]):
        landed = feeds.landed_by(time)
        cleaned = CleanedFeeds(landed, root)
        assert cleaned.bring_up_to_date() > 0
        assert_as_cleaned_again(cleaned, landed)
    version = cleaned.record.current_version()
    assert cleaned.bring_up_to_date() == 0 and cleaned.record.current_version() == version
    files = cleaned._record().where("dataset = 'files'")
    assert files.count() == files.select("file_id").distinct().count() == feeds.manifest.count()
    # Each row keeps the end of the day on which its file landed.
    days = {r[0] for r in feeds.manifest.where("feed = 'visits'").select(F.to_date("landed_at")).collect()}
    assert {t.date() for (t,) in cleaned.visits().select("load_time").distinct().collect()} <= days


def test_stopped_run_starts_again(spark, sf0001, monkeypatch):
    feeds = FeedSet.from_directory(spark, sf0001)
    cleaned = CleanedFeeds(feeds, new_run_dir(spark, "new-files-test"))
    publish, calls = VersionedDataset.publish, []

    def stops(self, *args, **kwargs):
        calls.append(1)
        if len(calls) in (1, 4):  # all data of the run are written, but its record isn't
            raise KeyboardInterrupt
        return publish(self, *args, **kwargs)

    monkeypatch.setattr(VersionedDataset, "publish", stops)
    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            cleaned.bring_up_to_date()
    cleaned.bring_up_to_date()
    assert_as_cleaned_again(cleaned, feeds)


def test_months_in_many_folders_are_merged(spark, sf0001, monkeypatch):
    monkeypatch.setattr("carepulse.plans.new_files.MOST_FOLDERS", 1)
    feeds = FeedSet.from_directory(spark, sf0001)
    cleaned = CleanedFeeds(feeds, new_run_dir(spark, "new-files-test"))
    cleaned.bring_up_to_date()
    months = [(p.year, p.month) for p in cleaned._parts("transactions")]
    assert len(months) == len(set(months))
    assert_as_cleaned_again(cleaned, feeds)
