"""Publishing to a catalog: persistent views over registered table versions answer as
the DataFrame jobs do, and catalog tables gain missing columns without losing any."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from wattmesh.jobs import matching
from wattmesh.jobs.common import summary_stamp
from wattmesh.plans.catalog import evolve_catalog_table
from wattmesh.plans.refresh import RegisterState, publish
from wattmesh.session import fresh_store_root, shared_dir
from wattmesh.specs import SOLAR

from rows import diff, spark_rows


def test_catalog_views_equal_the_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    db = f"wm_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{shared_dir(spark)}/{db}'")
    customers = spark.read.parquet(f"{folder}/customer_register.parquet")
    customers.write.saveAsTable(f"{db}.customer_register")
    initial = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in
               ("cur_netzanschlusspunkte", "cur_lokationen", "cur_einheiten_solar", "cur_einheiten_stromspeicher")}
    state = RegisterState(spark, fresh_store_root(spark, "test-catalog"), initial)
    e, t = summary_stamp(spark, folder, None, None)
    published = publish(state, e, t, customers, catalog_database=db, customer_table=f"{db}.customer_register")
    assert [o for o, _ in published] == ["summary", "customer_match", "unmetered_points"]
    got = spark_rows(spark.table(f"{db}.vw_customer_mastr_match"))
    want = spark_rows(matching.customer_match(spark, folder))
    assert got == want, diff(got, want)
    got = spark_rows(spark.table(f"{db}.vw_mastr_sel_without_melo"))
    assert got == spark_rows(matching.unmetered_points(spark, folder))
    # A second publish re-points the tables; the views follow without being recreated.
    publish(state, e, dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc), customers, catalog_database=db,
            customer_table=f"{db}.customer_register", build_views=False)
    stamps = spark.table(f"{db}.mastr_melo_summary").select(F.max("built_at_utc")).first()[0]
    assert stamps.year == 2031
    assert spark.table(f"{db}.vw_customer_mastr_match").count() == customers.count()


def test_catalog_table_gains_missing_columns(spark):
    db = f"wm_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{shared_dir(spark)}/{db}'")
    table = f"{db}.cur_einheiten_solar"
    spark.createDataFrame([("SEE1", "x")], "EINHEIT_MASTR_NUMMER string, ort string").write.saveAsTable(table)
    report = {(r.column_name, r.action) for r in evolve_catalog_table(spark, table, SOLAR.current_schema()).collect()}
    assert ("EINHEIT_MASTR_NUMMER", "kept") in report and ("postleitzahl", "added") in report
    assert ("einheit_mastr_nummer", "added") not in report
    row = spark.table(table).first()
    assert row["EINHEIT_MASTR_NUMMER"] == "SEE1" and row["postleitzahl"] is None
    again = {r.action for r in evolve_catalog_table(spark, table, SOLAR.current_schema()).collect()}
    assert again == {"kept"}
    created = {r.action for r in evolve_catalog_table(spark, f"{db}.stg_new", SOLAR.current_schema()).collect()}
    assert created == {"created"} and spark.catalog.tableExists(f"{db}.stg_new")


def test_publish_outputs_to_a_catalog(spark, data_root):
    from wattmesh.jobs import loads, summary

    folder = f"{data_root}/sf0.001"
    db = f"wm_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{shared_dir(spark)}/{db}'")
    spark.read.parquet(f"{folder}/customer_register.parquet").write.saveAsTable(f"{db}.customers")
    counts = {r.object: (r.kind, r.row_count) for r in
              loads.publish_outputs(spark, folder, catalog_database=db, customer_table=f"{db}.customers").collect()}
    assert counts == {
        "summary": ("table", summary.meter_summary(spark, folder).count()),
        "customer_match": ("catalog view", matching.customer_match(spark, folder).count()),
        "unmetered_points": ("catalog view", matching.unmetered_points(spark, folder).count()),
    }
