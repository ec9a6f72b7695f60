"""From text files to the delivered file."""

import os
import random

import pytest

from weatherloom.plans.delivery import TextInputs, deliver_weather_file, usable_places
from weatherloom.sources.tables import OBSERVATION_COLUMNS, read_delimited

# Made-up towns and stations for the test.
PLACES = [("Upper \"Creek\", East", "NTH", -30.0, 145.0, 10), (" Sankt Jörgen ", "EST", -31.0, 146.0, 1),
          (" Sankt Jörgen ", "EST", -33.0, 149.0, 1), ("No State", "", -30.0, 145.0, 1),
          ("", "NTH", -30.0, 145.0, 1), ("Nowhere", "NTH", "", 145.0, 1),
          ("No Code Row", "STH", -40.0, 130.0, 1)]
STATIONS = [("Älv, \"A\"", -30.0, 145.2), ("Beta ", -33.0, 149.01), ("Gamma", -40.0, 130.0),
            ("", -30.0, 145.0)]
CODES = [("Älv, \"A\"", "AAA"), ("Beta ", ""), ("", "ZZZ")]


def text(value) -> str:
    value = str(value)
    return '"' + value.replace('"', '""') + '"' if any(c in value for c in '",') else value


def write_csv(folder: str, name: str, heading: list[str], rows: list[tuple], rng) -> str:
    order = list(range(len(heading)))
    rows = list(rows)
    rng.shuffle(order)
    rng.shuffle(rows)
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as out:
        for row in [tuple(heading), *rows]:
            out.write(",".join(text(row[k]) for k in order) + "\n")
    return path


def inputs(folder: str, seed: int) -> TextInputs:
    rng = random.Random(seed)
    days = [f"2016-{m:02}-{d:02}" for m in range(1, 13) for d in range(1, 32)]
    observed = [tuple({"Date": day, "Location": name, "MinTemp": "10.0", "MaxTemp": "15",
                       "Sunshine": "7", "Pressure9am": "NA"}.get(c, "") for c in OBSERVATION_COLUMNS)
                for day in days for name, *_ in STATIONS]
    return TextInputs(
        write_csv(folder, f"places{seed}", ["name", "state_code", "latitude", "longitude",
                                            "elevation"], PLACES, rng),
        write_csv(folder, f"stations{seed}", ["City", "latitude", "longitude"], STATIONS, rng),
        write_csv(folder, f"codes{seed}", ["Location_Name", "IATA_ICAO_CODE"], CODES, rng),
        write_csv(folder, f"observations{seed}", list(OBSERVATION_COLUMNS), observed, rng))


def test_one_line_per_place_whatever_the_order_of_rows_and_columns(spark, scratch):
    output, aside = f"{scratch}/delivered", f"{scratch}/aside"
    found = [sorted(r[0] for r in deliver_weather_file(spark, inputs(scratch, k), output, aside,
                                                       single_file=k == 2).collect())
             for k in (1, 2)]
    assert found[0] == found[1]
    fields = [line.split("|") for line in found[0]]
    # The second row of the repeated place lies nearest to its station, which has an empty code.
    assert [(f[0], f[1], f[3:]) for f in fields] == [
        ("AAA", "-30.0,145.0", ["Partial Cloudy", "12.5", "1001", "55"]),
        ("", "-33.0,149.0", ["Partial Cloudy", "12.5", "1001", "55"])]
    assert len([f for f in os.listdir(output) if f.startswith("part-")]) == 1
    reasons = {(r["name"], r["reason"]) for r in spark.read.parquet(aside).collect()}
    assert reasons == {(None, "missing_name"), ("No State", "missing_state"),
                       ("Nowhere", "missing_coordinate")}


def test_text_fields_survive_exactly(spark, scratch):
    usable, _ = usable_places(read_delimited(spark, inputs(scratch, 3).places, "place_file"))
    assert {r["place_key"] for r in usable.collect()} == {
        'Upper "Creek", EastNTH', " Sankt Jörgen EST", "No Code RowSTH"}


def test_files_with_other_column_orders_are_refused(spark, scratch):
    for name, lines in (("a.csv", "City,latitude,longitude\nA,1,2\n"),
                        ("b.csv", "latitude,City,longitude\n1,B,2\n")):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as out:
            out.write(lines)
    with pytest.raises(Exception, match="(?i)header"):
        read_delimited(spark, scratch, "station_file").collect()
