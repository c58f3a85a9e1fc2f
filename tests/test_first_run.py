"""The first run of a store has no earlier version to look for."""

from __future__ import annotations

from telemart import schemas as S
from telemart.plans import daily as D
from telemart.plans.defaults import DEFAULT_WINDOW
from telemart.plans.sources import Sources
from telemart.plans.store import TableStore


def test_first_facts_are_written_once_and_buckets_follow_their_sessions(spark, data_root, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/s", new=True)
    D.backfill(store, Sources.load(spark, f"{data_root}/sf0.001"), DEFAULT_WINDOW)
    assert not [name for name, *_ in store._entries() if name.startswith("_incoming")]
    sessions = D.read_state(store, "stg_sessions")
    buckets = store.read("session_buckets", S.SESSION_BUCKETS)
    assert D.buckets_with_day(sessions).select(*buckets.columns).exceptAll(buckets).isEmpty()
    assert sessions.count() == buckets.count() > 0
