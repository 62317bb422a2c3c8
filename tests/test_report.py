"""The combined market report equals its sections run alone, and one market is a filter."""

from metropanel.plans.report import DEMOGRAPHIC_LABELS, publish_market_report, report_index
from metropanel.plans.sales import market_changes_job
from metropanel.sources.tables import Tables
from tests.oracle import normalise


def test_report_sections_and_single_market(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    store = Tables(spark, str(tmp_path))
    publish_market_report(spark, folder, store)
    changes = store.read("report_market_changes")
    assert normalise(tuple(r) for r in changes.collect()) == normalise(
        tuple(r) for r in market_changes_job(spark, folder).collect()
    )
    # 31080 is surveyed under a legacy code.
    assert store.read("report_annual_permits").where("geo_id = '31080'").count() > 0
    some = changes.select("geo_id").distinct().orderBy("geo_id").first().geo_id
    publish_market_report(spark, folder, store, geo_ids=[some], prefix="one")
    one = store.read("one_market_changes")
    assert normalise(tuple(r) for r in one.collect()) == normalise(
        tuple(r) for r in changes.where(changes.geo_id == some).collect()
    )
    index = {(r.section, r.geo_id): r.rows for r in report_index(store).collect()}
    assert index[("market_changes", some)] == one.count()
    labels = [r.label for r in store.read("one_demographics").orderBy("line").collect()]
    assert labels == list(DEMOGRAPHIC_LABELS.values())


def test_a_report_of_one_market_can_keep_the_nation(spark, data_root, tmp_path):
    store = Tables(spark, str(tmp_path))
    publish_market_report(spark, str(data_root / "sf0.001"), store, geo_ids=["31080"], include_national=True)
    found = {r.geo_id for r in store.read("report_market_changes").select("geo_id").distinct().collect()}
    assert found == {"31080", "99999"}
