"""Stored state: versions, logs, streams over table folders, and exact CSV round trips. All rows are made up."""

from __future__ import annotations

import datetime as dt

from fleetcast import schemas as S
from fleetcast.operators import splits as sp
from fleetcast.plans import ingest
from fleetcast.plans.features import labeled_features


def test_a_version_is_replaced_whole(spark, sf0001, tmp_folder):
    rows = labeled_features(spark, sf0001).persist()
    assert ingest.store_dataset(rows, tmp_folder, "v1").where("split = 'eval'").count() > 0
    only_train = rows.where(sp.hash_bucket() != 2)
    assert ingest.store_dataset(only_train, tmp_folder, "v1").where("split = 'eval'").count() == 0
    rows.unpersist()


def test_hash_split_does_not_depend_on_the_session_zone(spark):
    # This midnight does not exist in Sao Paulo.
    rows = spark.createDataFrame([(dt.datetime(2015, 10, 18), 1)], f"{S.TIME} timestamp_ntz, {S.ENTITY} long")
    before = spark.conf.get("spark.sql.session.timeZone")
    found = set()
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.add(rows.select(sp.hash_bucket(10**6)).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(found) == 1
