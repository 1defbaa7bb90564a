"""Reports and merges over captured pages and parcels, on small tables with known answers."""

from __future__ import annotations

import datetime as dt

from sightings import schemas
from sightings.operators import merge, pages, parcels
from sightings.sources import pages as page_src


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 1, 5, hour)


def _schedule(*addresses: str) -> str:
    cells = "".join(f"<tr><td>{a}</td></tr>" for a in addresses)
    return f"<table><tr><th>Address</th></tr>{cells}</table>"


LISTING = '<mat-option value="1">North</mat-option><mat-option> South </mat-option><mat-option value="">Blank</mat-option><mat-option value="4"> </mat-option>'


def _captures(spark):
    return spark.createDataFrame(
        [
            (1, 1, "listing", None, LISTING, _at(1)),
            (2, 1, "schedule", "1", _schedule("1 A St", "2 A St", "3 A St"), _at(2)),
            (3, 1, "schedule", "1", _schedule("1 A St", "Ditch", " ", "1 A St"), _at(3)),
            (4, 1, "schedule", "1", None, _at(4)),
            (5, 1, "schedule", "South", "<p>nothing here</p>", _at(2)),
            (6, 1, "schedule", "", None, _at(2)),
            (7, 1, "schedule", "unlisted", _schedule("9 Z St"), _at(2)),
        ],
        schemas.CAPTURES,
    )


def test_summary_counts_the_latest_good_capture_of_listed_groups(spark):
    captures = _captures(spark)
    listed = pages.clean_options(page_src.html_option_rows(captures)).select("id").distinct()
    cells = pages.clean_cells(page_src.html_table_rows(captures))
    summary = pages.run_summary(listed, pages.addresses_per_group(captures, cells))
    assert [tuple(r) for r in summary.collect()] == [(2, 1, 2)]


def test_summary_of_nothing_is_zero(spark):
    captures = _captures(spark).limit(0)
    cells = pages.clean_cells(page_src.html_table_rows(captures))
    listed = captures.selectExpr("group_id AS id")
    assert [tuple(r) for r in pages.run_summary(listed, pages.addresses_per_group(captures, cells)).collect()] == [(0, 0, 0)]


def test_options_without_a_usable_value(spark):
    found = pages.option_id_fallbacks(page_src.html_option_rows(_captures(spark)))
    assert sorted(map(tuple, found.collect())) == [("", "empty", 1, 1, 1), ("South", "name", 1, 1, 1)]


def test_page_groups_keep_their_first_sighting(spark):
    columns = "subdivision_id string, name string, first_seen_at timestamp, last_seen_at timestamp"
    stored = spark.createDataFrame([("1", "Old", _at(0), _at(0)), ("8", "Gone", _at(0), _at(0))], columns)
    merged = merge.upsert_page_groups(stored, pages.clean_options(page_src.html_option_rows(_captures(spark))))
    assert sorted(map(tuple, merged.collect())) == [
        ("", "Blank", _at(1), _at(1)),
        ("1", "North", _at(0), _at(1)),
        ("8", "Gone", _at(0), _at(0)),
        ("South", "South", _at(1), _at(1)),
    ]


def _parcels(spark, rows):
    return spark.createDataFrame(rows, "apn string, StreetNumb string, StreetDir string, StreetName string, StreetType string")


def test_preview_shows_ten_composed_addresses(spark):
    rows = [(f"p{i}", str(i), "N", "Oak", "St" if i % 2 else None) for i in range(30)]
    shown = parcels.address_preview(_parcels(spark, rows)).collect()
    assert len({r.apn for r in shown}) == 10
    assert all(r.address == f"{r.apn[1:]} N Oak St" and int(r.apn[1:]) % 2 for r in shown)


def test_parcels_match_accounts_by_spelling_or_search(spark):
    rows = [("p1", "1", "N", "Oak", "Street"), ("p2", "1", "N", "Oak", "Street"), ("p3", ".", ",", ".", ","), ("p4", "7", "E", "Elm", "Rd")]
    members = spark.createDataFrame(
        [("10", "1 N Oak Street"), ("11", "1 n  oak street"), ("12", "1 North Oak St."), ("13", "- -"), ("14", "PO Box 3"), ("15", None)],
        "id string, address string",
    )
    searches = spark.createDataFrame(
        [(1, "7 E Elm Rd", "0014", "7 ELM", _at(1)), (2, "7 E Elm Rd", "0014", "7 E ELM RD", _at(2)), (3, "7 E Elm Rd", None, None, _at(3))],
        "seq long, searched string, account string, complete_address string, observed_at timestamp",
    )
    found = parcels.parcel_member_match(_parcels(spark, rows), members, searches)
    assert sorted((r.member_id, r.apn, r.n_parcels, r.method, r.found_address) for r in found.collect()) == [
        ("10", "p1", 2, "exact", None),
        ("11", "p1", 2, "normalized", None),
        ("12", "p1", 2, "standardized", None),
        ("14", "p4", 1, "lookup", "7 E ELM RD"),
    ]


def test_parcels_match_accounts_despite_one_typing_error(spark):
    rows = [
        ("p1", "12", "N", "Meadow", "St"),
        ("p2", "12", "N", "Meadow", "St"),
        ("p3", "7", "E", "Elm", "Rd"),
        ("p4", "9", "W", "Long Hill", "Ave"),
        ("p5", "", "N", "Nowhere", "St"),
    ]
    members = [
        ("typo", "12 North Medow Street"),
        ("swap", "12 N Maedow St"),  # two errors
        ("number", "13 N Meadow St"),
        ("direction", "12 S Meadow St"),
        ("type", "12 N Meadow Ct"),
        ("same", "7 E Elm Road"),
        ("near", "7 E Elms Rd"),  # its parcel has a member with the same text
        ("letter", "9 W. Long Hull Avenue"),
        ("none", "N Nowhera St"),
    ]
    searches = spark.createDataFrame([], "seq long, searched string, account string, complete_address string, observed_at timestamp")
    found = parcels.parcel_member_match(_parcels(spark, rows), spark.createDataFrame(members, "id string, address string"), searches)
    assert sorted((r.member_id, r.apn, r.n_parcels, r.method) for r in found.collect()) == [
        ("letter", "p4", 1, "mistyped"),
        ("same", "p3", 1, "standardized"),
        ("typo", "p1", 2, "mistyped"),
    ]
