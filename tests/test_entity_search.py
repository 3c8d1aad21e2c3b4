"""Searching entities by name, on tax rows made up for the test."""

from pyspark.sql import functions as F

from auditlake.plans.entity_search import find_entities, search_precision, search_rows

TAX = "reg_code string, entity_name string, entity_type string, emtak_field string, county int, year int, quarter int"


def test_candidates_are_one_edit_away_in_other_quarters(spark):
    row = lambda code, name, quarter, field="TRADE", county=1: (code, name, "T", field, county, 2020, quarter)
    tax = spark.createDataFrame([
        row("1", "alpha ", 1), row("1", "ALPHA", 2), row("2", "Alpho", 1), row("3", "Beta", 1), row("4", "Gamma", 1, None, None),
        row("5", "Gamma", 1), row("6", "Twin", 2), row("7", "Twins", 3), row(None, "x", 1), row("8", None, 1),
        row("9", "candle", 1), row("10", "cadle", 2),
    ], TAX)
    known = search_rows(tax)
    asked = spark.createDataFrame([
        row(None, "alph", 1), row(None, "alph", 3), row(None, "beta", 1), row(None, "bet", 2), row(None, "ebta", 2), row(None, "gama", 2, None, None),
        row(None, "twin", 2), row(None, "twin", 1), row(None, "alph", 1),
    ], TAX)
    got = {(r["name"], r["quarter"]): (r.candidates, r.proposed_code) for r in find_entities(search_rows(asked), known).collect()}
    assert got == {("ALPH", 1): (1, "1"), ("ALPH", 3): (2, None), ("BETA", 1): (0, None), ("BET", 2): (1, "3"), ("EBTA", 2): (0, None),
                   ("GAMA", 2): (1, "4"), ("TWIN", 2): (1, "7"), ("TWIN", 1): (2, None)}
    shares = {r.quarter: r.precision for r in search_precision(known, lambda name: F.concat(F.substr(name, F.lit(1), F.lit(2)), F.substr(name, F.lit(4)))).collect()}
    # "CANDLE" without its third letter leads to the wrong entity, "ALPHA" to the right one.
    assert shares == {1: 0.5, 2: 1.0}
