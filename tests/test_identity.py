"""Tests for entity resolution, using synthetic cases and accuracy on held-out labels."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from marksdue.identity import matcher, shared_accounts
from marksdue.identity.matcher import (
    find_candidate_matches,
    learned_name_matcher,
    match_names,
)
from marksdue.identity.people import teacher_entity_resolution
from marksdue.identity.shared_accounts import SHARED_AREA, shared_account_attribution
from marksdue.models.scores import read_metrics
from marksdue.runtime import create_small_df
from tests.samples import MONTH, numbered, row
from tests.support import plain_tidy, read_table_rows, make_text_df, collect_tuples


def test_matcher_is_accurate_on_held_out_aliases(spark, large, out):
    matches = learned_name_matcher(spark, large, out).toArrow().to_pandas()
    labelled = matches.dropna(subset="known_match")
    accuracy = (labelled.predicted_match == labelled.known_match).mean()
    assert matches.teacher.is_unique
    assert accuracy > 0.9
    assert matches.score.between(0, 1).equals(matches.predicted_match.notna())
    assert read_metrics(spark, out) == {"labelled": len(labelled), "accuracy": accuracy}


def test_known_alias_does_not_leak_into_own_prediction(spark):
    roster_names = [
        f"{first} {last}"
        for first in ("Ada", "Ida", "Kim")
        for last in ("Lane", "Moss")
    ]

    def predict_match(known_match):
        rows = [
            *[(f"{name}e", name) for name in roster_names[1:]],
            ("Ada Lanee", known_match),
        ]
        names_df = create_small_df(spark, rows, "teacher string, known_match string")
        matches_df = match_names(
            names_df, make_text_df(spark, roster_names).toDF("roster_name")
        )
        return collect_tuples(
            matches_df.where("teacher = 'Ada Lanee'"), "predicted_match", "score"
        )

    assert predict_match("Ada Lane") == predict_match("Ida Lane")


def test_matches_name_with_two_error_types(spark):
    first_names = ("Amelia", "Bruno", "Carla", "Dimas")
    last_names = ("Lane", "Moss", "Hartono", "Wijaya")
    roster_names = [
        f"{first} Ayu {last}" for first in first_names for last in last_names
    ]
    roster_names.remove("Amelia Ayu Hartono")
    labelled = [(name.replace("Ayu ", ""), name) for name in roster_names]
    labelled += [
        (" ".join(reversed(f"{name}e".split())), name) for name in roster_names
    ]
    misspellings = ["Hartono Amelai Putri", "Amelia Hartonno", "Ame Putri Hartono"]
    rows = labelled + [(name, None) for name in misspellings]
    names_df = create_small_df(spark, rows, "teacher string, known_match string")
    roster_df = make_text_df(spark, [*roster_names, "Amelia Putri Hartono"]).toDF(
        "roster_name"
    )
    matches_df = match_names(names_df, roster_df).where("known_match IS NULL")
    assert (
        collect_tuples(matches_df, "predicted_match") == [("Amelia Putri Hartono",)] * 3
    )


def test_large_roster_candidates_include_true_match_despite_typo_in_each_word(spark):
    # Synthetic names and typos, built from so few syllables that every trigram is common.
    rng = random.Random(1)
    syllables = ["".join(letters) for letters in product("bdklmnrt", "aeiou")]

    def generate_word():
        return "".join(rng.sample(syllables, 4)).title()

    roster_names = sorted(
        {f"{generate_word()} {generate_word()}" for _ in range(200_000)}
    )
    typo_pairs = [
        (f"X{name[1:9]}Zy{name[11:]}", name) for name in rng.sample(roster_names, 20)
    ]
    names_df = create_small_df(spark, typo_pairs, "teacher string, known_match string")
    candidates_df = find_candidate_matches(
        names_df, make_text_df(spark, roster_names).toDF("roster_name")
    )
    true_matches_df = candidates_df.where("roster_name = known_match")
    assert sorted(collect_tuples(true_matches_df, "teacher", "roster_name")) == sorted(
        typo_pairs
    )


def test_name_without_similar_candidates_falls_back_to_full_roster(spark):
    # Synthetic names and typos. "Kmi Msos" shares no trigram with any roster name.
    first_names = ("Ada", "Bruno", "Carla", "Kim")
    last_names = ("Lane", "Moss", "Hartono", "Wijaya")
    roster_names = [
        f"{first} {last}" for first, last in product(first_names, last_names)
    ]
    rows = [
        *[(f"{name}e", name) for name in roster_names],
        ("Kmi Msos", None),
        ("", None),
    ]
    names_df = create_small_df(spark, rows, "teacher string, known_match string")
    matches_df = match_names(
        names_df, make_text_df(spark, roster_names).toDF("roster_name")
    )
    predictions = collect_tuples(
        matches_df.where("known_match IS NULL"), "teacher", "predicted_match"
    )
    assert dict(predictions) == {"Kmi Msos": "Kim Moss", "": None}


def test_matches_equal_exhaustive_pairwise_scoring(spark, medium, monkeypatch):
    def collect_matches():
        return dict(
            collect_tuples(
                learned_name_matcher(spark, medium), "teacher", "predicted_match"
            )
        )

    actual = collect_matches()
    monkeypatch.setattr(matcher, "stranger_ceiling", lambda *_: F.lit(1.0))
    assert actual == collect_matches()


def test_entity_resolution_disambiguates_similar_names_by_activity(spark, tables):
    days = [f"2024-03-0{day}" for day in range(1, 5)]
    rows = [row("Ada Lane", day, code="1") for day in days]
    rows += [row("Ada Lanne", "2024-03-08", code="1")]
    rows += [row("Ida Lane", day, code="2", center_name="South") for day in days]
    rows += [
        row("Kim Moss", day, code="3", center_name=center)
        for day in days
        for center in "AB"
    ]
    rows += [row(name, code="4") for name in ("Lou Park", "Lou Parks")]
    roster = [
        (MONTH, name, None, "North") for name in ("Ada Lane", "Lou Park", "Lou Parks")
    ]
    data_dir = tables(
        raw_export=numbered(*rows),
        roster=roster,
        branch_roster=[("LANE ADA", None)],
        teacher_aliases=[("Addy", "Ada Lanne")],
    )
    resolved_df = teacher_entity_resolution(spark, data_dir)
    assert sorted(
        collect_tuples(resolved_df, "tidy_name", "person", "several_people")
    ) == [
        ("Ada Lane", "Ada Lane", False),
        ("Ada Lanne", "Ada Lane", False),
        ("Addy", "Ada Lane", False),
        ("Ida Lane", "Ida Lane", False),
        ("Kim Moss", "Kim Moss", True),
        ("Lane Ada", "Ada Lane", False),
        ("Lou Park", "Lou Park", False),
        ("Lou Parks", "Lou Parks", False),
    ]


def test_entity_resolution_recovers_held_out_aliases_and_flags_shared_account(
    spark, medium, tables
):
    inputs = {
        name: read_table_rows(medium, name)
        for name in ("raw_export", "roster", "branch_roster")
    }
    resolved_df = teacher_entity_resolution(spark, tables(**inputs, teacher_aliases=[]))
    person_by_name = dict(collect_tuples(resolved_df, "tidy_name", "person"))
    held_out = [
        tuple(alias.values()) for alias in read_table_rows(medium, "teacher_aliases")
    ]
    recovered = [
        person_by_name[a] == person_by_name[b]
        for a, b in held_out
        if a in person_by_name and b in person_by_name
    ]
    assert sum(recovered) > 0.85 * len(recovered) > 0
    roster_names = {
        record["roster_name"] for record in inputs["roster"]
    } & person_by_name.keys()
    assert len({person_by_name[name] for name in roster_names}) == len(roster_names)
    assert collect_tuples(resolved_df.where("several_people"), "tidy_name") == [
        ("Online Pool",)
    ]


def test_attribution_prefers_students_usual_teacher_when_available(spark, tables):
    rows = [
        row("Ada", "2024-03-01", code="1"),
        row("Ada", "2024-03-02", code="1"),
        row("Bo", "2024-03-03", code="1"),
        row("Cy", "2024-03-03", code="2", center_name="South"),
        row("Pool", "2024-03-01", code="1"),
        row("Pool", "2024-03-10", code="1"),
        row("Pool", "2024-03-11", code="9", center_name="South"),
        row("Pool", "2024-03-12", code=None, center_name=None),
    ]
    roster = [(MONTH, "Pool", None, None, SHARED_AREA)]
    result_df = shared_account_attribution(
        spark, tables(raw_export=numbered(*rows), roster=roster)
    )
    assert collect_tuples(
        result_df.orderBy("class_day"), "suggested_teacher", "basis"
    ) == [
        ("Bo", "students"),
        ("Ada", "students"),
        ("Cy", "center"),
        (None, "none"),
    ]


def test_attribution_finds_only_available_teacher_regardless_of_center_size(
    spark, tables
):
    rows = []
    for size in (21, 500):
        teachers, center = [f"Teacher {size} {i}" for i in range(size)], {
            "center_name": str(size)
        }
        rows += [row(name, "2024-03-11", code=name, **center) for name in teachers[1:]]
        rows += [row(name, "2024-03-01", code=name, **center) for name in teachers]
        rows += [row(f"Pool {size}", "2024-03-11", code="new", **center)]
    roster = [(MONTH, f"Pool {size}", None, None, SHARED_AREA) for size in (21, 500)]
    result_df = shared_account_attribution(
        spark, tables(raw_export=numbered(*rows), roster=roster)
    )
    assert sorted(collect_tuples(result_df, "suggested_teacher")) == [
        ("Teacher 21 0",),
        ("Teacher 500 0",),
    ]


def test_attribution_keeps_all_available_teachers_for_skewed_student_keys(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(shared_accounts, "PAIRS_PER_SALT", 250)
    rows, sizes = [], (200, 201, 600)
    for size in sizes:
        teachers = [f"Teacher {size} {i}" for i in range(size)]
        student = {"code": str(size), "center_name": None}
        rows += [row(name, "2024-03-01", **student) for name in teachers]
        rows += [
            row(name, "2024-03-11", **student) for name in (teachers[0], f"Pool {size}")
        ]
    roster = [(MONTH, f"Pool {size}", None, None, SHARED_AREA) for size in sizes]
    result_df = shared_account_attribution(
        spark, tables(raw_export=numbered(*rows), roster=roster)
    )
    expected = {f"Pool {size}": size - 1 for size in sizes}
    assert dict(collect_tuples(result_df, "shared_account", "candidates")) == expected


def test_attribution_recovers_teachers_of_sessions_moved_to_shared_accounts(
    spark, medium, tables, out
):
    exports = read_table_rows(medium, "raw_export")
    aliases = read_table_rows(medium, "teacher_aliases")
    roster = read_table_rows(medium, "roster")
    excluded_names = {
        "",
        *[
            record["roster_name"]
            for record in roster
            if record["teacher_area"] == SHARED_AREA
        ],
    }
    alias_map = dict(alias.values() for alias in aliases)
    teacher_by_account = {}
    for record in exports:
        teacher = plain_tidy(record["teacher"] or "")
        teacher = alias_map.get(teacher, teacher)
        if teacher not in excluded_names and (record["class_date"] or "")[:10].endswith(
            "7"
        ):
            record["teacher"] = plain_tidy(f"Pool Of {teacher}")
            teacher_by_account[record["teacher"]] = teacher
    roster += [
        (MONTH, account, None, None, SHARED_AREA) for account in teacher_by_account
    ]

    def run_attribution(rows, out=None):
        data_dir = tables(raw_export=rows, roster=roster, teacher_aliases=aliases)
        result = shared_account_attribution(spark, data_dir, out).toArrow().to_pandas()
        moved = result[result.shared_account.isin(teacher_by_account)]
        return moved.assign(
            right=moved.suggested_teacher
            == moved.shared_account.map(teacher_by_account)
        )

    attributed = run_attribution(exports, out)
    center_baseline = run_attribution([record | {"code": None} for record in exports])
    assert read_metrics(spark, out)["accuracy"] == pytest.approx(
        attributed.right.mean(), abs=0.15
    )
    assert attributed.right.mean() > max(0.5, 2 * center_baseline.right.mean())
    for _, confidence_bin in attributed.groupby(attributed.confidence >= 0.5):
        assert confidence_bin.right.mean() == pytest.approx(
            confidence_bin.confidence.mean(), abs=0.1
        )
