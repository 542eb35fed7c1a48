import pytest

from tidemill.plans import cdc_yield, orders, words


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001, capsys):
    cdc_yield.cdc_daily_yield(spark, sf001).explain("formatted")
    text = capsys.readouterr().out
    assert "source:struct<db:string,table:string,file:string,pos:bigint,row:int>" in text
    assert "PushedFilters: [IsNotNull(source.db), IsNotNull(source.table), " \
           "EqualTo(source.db,plant_ops), EqualTo(source.table,yield_records)]" in text
