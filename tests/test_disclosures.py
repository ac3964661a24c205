"""Disclosures and movements on small tables made up for the tests."""

import datetime as dt

from ferry.operators.disclosures import disclosures
from ferry.operators.movements import country_movements


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def test_requests_count_from_the_landing_of_the_first_match(spark):
    files = spark.createDataFrame([(1, at(2)), (2, at(5, 12))], "file_id long, landed_at timestamp")
    rows = [(7, "Peru", 1), (7, "Peru", 1), (7, "Chile", 2), (8, "Peru", 2), (9, "peru", 1), (None, "Peru", 1), (5, None, 1)]
    records = spark.createDataFrame(rows, "id long, country string, file_id long")
    asked = [
        ("Peru", at(1), ["tags"]), ("Peru", at(2), ["id"]), ("Peru", at(5, 13), ["id", "email"]),
        ("Peru", at(5, 13), ["id", "email"]), ("Chile", at(5, 11), ["balance"]), ("Chile", at(9), ["country"]),
    ]
    requests = spark.createDataFrame(asked, "country string, requested_at timestamp, columns array<string>")
    found = {r[0]: tuple(r)[1:] for r in disclosures(records, files, requests).collect()}
    assert found == {
        7: (4, at(2), at(9), ["country", "email", "id"]),
        8: (2, at(5, 13), at(5, 13), ["email", "id"]),
    }
    assert disclosures(records, files, requests.limit(0)).count() == 0


def test_moves_within_a_date_do_not_count(spark):
    files = spark.createDataFrame([(1, at(1))], "file_id long, landed_at timestamp")
    rows = [
        (1, "Peru", at(1), 1, 0), (1, "Chile", at(2, 3), 1, 1), (1, "Peru", at(2, 4), 1, 2), (1, None, at(4), 1, 3),
        (2, "Peru", at(2), 1, 4), (2, "Peru", at(3), 1, 5), (3, "Peru", None, 1, 6), (4, "Peru", at(1), 2, 0),
    ]
    schema = "id long, country string, updated_at timestamp, file_id long, record_pos long"
    found = {tuple(r) for r in country_movements(spark.createDataFrame(rows, schema), files).collect()}
    day = lambda n: dt.date(2026, 1, n)
    assert found == {
        (day(1), "Peru", 1, 0, 1), (day(2), "Peru", 1, 0, 2), (day(4), "Peru", 0, 1, 1), (day(4), None, 1, 0, 1)
    }
