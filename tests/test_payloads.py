"""Test decoding of listing pages and ads. The malformed bodies here are synthetic."""

import json
import random
from datetime import datetime

import pytest

from tests.builders import (
    DAY,
    NOW,
    by,
    collect_sorted,
    fetch,
    make_flat_body,
    make_df,
    make_nested_body,
    page,
    make_taxonomy,
)
from vacancylake.jobs import archive, images
from vacancylake.operators.postings import to_postings
from vacancylake.schemas import (
    ATTACHMENT_TEXT,
    DETAIL_PAYLOADS,
    FACT_COLUMNS,
    LISTING_PAYLOADS,
)
from vacancylake.sources.details import decode_details, decode_valid_ads
from vacancylake.sources.listings import decode_distinct_pages, sightings


def make_payloads_df(spark, bodies, feed="nested"):
    rows = [fetch(seq, feed=feed, body=body) for seq, body in enumerate(bodies)]
    return make_df(spark, DETAIL_PAYLOADS, rows)


def test_listings_keep_it_category_ads_with_valid_ids(spark):
    entries = [
        {"id": 1, "categories": [3, 10]},
        {"id": " 02", "categories": [None, 10]},
        {"id": 3, "categories": [100, "10"]},
        {"id": 4},
        {"id": None, "categories": [10]},
        {"id": 6.5, "categories": [10]},
        {"id": True, "categories": [10]},
        "no entry",
        {"id": 10**25, "categories": [10]},
    ]
    nested_page = page(1, body=json.dumps({"vacancies": entries}))
    pages_df = make_df(
        spark, LISTING_PAYLOADS, [nested_page, nested_page, page(2, [7, 7], "flat")]
    )
    result_df = sightings(decode_distinct_pages(pages_df)).select(
        "seq", "entry_no", "web_id"
    )
    expected = [
        (1, 1, "1"),
        (1, 2, " 02"),
        (1, 9, str(10**25)),
        (2, 1, "7"),
        (2, 2, "7"),
    ]
    assert collect_sorted(result_df) == expected


def test_malformed_or_failed_pages_yield_no_ids(spark):
    flat_body = '[{"id": 1}, {"id": 2}]'
    bodies = [
        flat_body[:-4],
        flat_body + "]",
        flat_body + flat_body,
        '{"vacancies": []}',
        "null",
        "",
        None,
    ]
    rows = [page(seq, feed="flat", body=body) for seq, body in enumerate(bodies)]
    rows += [
        page(10, [1], http_status=None),
        page(11, [1], http_status=400),
        page(12, body=flat_body),
    ]
    pages = by(
        decode_distinct_pages(make_df(spark, LISTING_PAYLOADS, [*rows, page(13)])),
        "seq",
    )
    assert {
        seq: row.web_ids for seq, row in pages.items() if row.web_ids is not None
    } == {13: []}


@pytest.mark.parametrize(
    ("feed", "cases"),
    [
        (
            "nested",
            {
                f"\n {make_nested_body(surprise={'new': [1]})} ": None,
                make_nested_body(skills="no list", details=7, languages=[3]): None,
                make_nested_body(highlights={"location": {"countryId": "2"}}): None,
                None: "fetch_failed",
                "": "bad_json",
                "null": "bad_json",
                "<html>": "bad_json",
                make_nested_body()[:-1]: "bad_json",
                make_nested_body() + "] tail": "bad_json",
                make_nested_body() + "," + make_nested_body(): "bad_json",
                f"[{make_nested_body()}]": "bad_json",
                "{}": "id_not_in_payload",
                make_nested_body("2"): "id_not_in_payload",
                '{"pageProps": {"vacancy": {"1": "gone"}}}': "id_not_in_payload",
                make_nested_body(
                    highlights={"location": None, "salaryTo": "x"}
                ): "unknown_country",
                make_nested_body(
                    highlights={"salaryFrom": "12d"}, settings=None
                ): "bad_salary",
                make_nested_body(highlights={"salaryTo": True}): "bad_salary",
                make_nested_body(settings={"dateStart": "2024-01-01"}): "bad_date",
            },
        ),
        (
            "flat",
            {
                make_flat_body(alga_no_lidz=12_000_000.5): None,
                '{"alga_no_lidz": "first of two", ' + make_flat_body()[1:]: None,
                make_flat_body().replace('"', "'"): "bad_json",
                "{}": "bad_salary",
                make_flat_body(alga_no_lidz=-5): "bad_salary",
                make_flat_body(aktuala_lidz="2024-02-30"): "bad_date",
            },
        ),
    ],
)
@pytest.mark.parametrize("with_texts", [False, True])
def test_reject_reason_is_the_first_failed_check(spark, feed, cases, with_texts):
    decoded = decode_details(make_payloads_df(spark, cases, feed), with_texts).collect()
    assert {body: row.reason for body, row in zip(cases, decoded)} == cases


def test_bad_json_detection_matches_a_strict_parser(spark):
    rng = random.Random(1)
    valid_body = make_nested_body(
        skills=[{"value": "a\\b"}], extra=[1.5, {"k": [None, True]}]
    )

    def fuzz_body():
        start = rng.randrange(len(valid_body) + 1)
        noise = "".join(rng.choices('{}[],:" 0x\\\n', k=rng.randrange(3)))
        return (
            valid_body[:start]
            + noise
            + valid_body[start + rng.choice([0, 1, 2, 9, 999]) :]
        )

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    bodies = [fuzz_body() for _ in range(3_000)]
    decoded = decode_details(make_payloads_df(spark, bodies), with_texts=True).collect()
    for body, row in zip(bodies, decoded):
        assert (row.reason == "bad_json") != is_json_object(body), body


def test_type_mismatch_in_one_field_does_not_affect_other_fields(spark):
    highlights = {"salaryFrom": 12_000_000.5, "salaryTo": 0.0, "remoteWork": 0.0}
    bodies = [
        make_nested_body(highlights=highlights, skills=skills)
        for skills in (None, "x", [7], {})
    ]
    ads = (
        decode_valid_ads(make_payloads_df(spark, bodies), with_texts=True)
        .drop("seq")
        .collect()
    )
    assert ads == ads[:1] * 4
    assert (ads[0].salary_max, ads[0].remote) == (12_000_000.5, False)


def test_both_feeds_decode_to_the_same_schema(spark):
    highlights = {
        "salaryFrom": "900",
        "salaryTo": 0,
        "ratePer": "MONTHLY",
        "remoteWork": 1,
    }
    no_town = {"location": {"countryId": 1, "townId": None}}
    address = "Latvija, Ozolu iela 1, LV-1010, Cēsis"
    rows = [
        fetch(1, 'a"b', body=make_nested_body('a"b', highlights)),
        fetch(
            2, body=make_nested_body(highlights=no_town, position=None, employerName="")
        ),
        fetch(
            3,
            feed="flat",
            body=make_flat_body(adrese=address, ir_attalinati_veicams_darbs=0.0),
        ),
    ]
    dates = datetime(2024, 1, 10), datetime(2024, 2, 10)
    ads = (
        decode_valid_ads(make_df(spark, DETAIL_PAYLOADS, rows))
        .select(*FACT_COLUMNS)
        .collect()
    )
    assert list(map(tuple, ads)) == [
        ("Python developer", "Acme", 900, 900, False, True, *dates, "LV", "Rīga"),
        (None, "", 0, 0, True, False, *dates, "LV", None),
        ("Programmētājs", None, 1200, 1800, None, False, *dates, "Latvija", "Cēsis"),
    ]


def test_descriptions_and_summaries(spark):
    sections = [
        {"content": "<p>One</p>"},
        {"content": ""},
        {"content": None},
        {"content": "Two"},
    ]
    details = {"standardDetails": sections, "fileDetails": {"fileId": "poster"}}
    languages = [{"iso": "lv"}, {"iso": "EN"}, {"iso": "lv"}]
    rows = [
        fetch(
            1,
            body=make_nested_body(details=details, nativeTranslation={"content": None}),
        ),
        fetch(
            2,
            body=make_nested_body(details=details, nativeTranslation={"content": "Go"}),
        ),
        fetch(
            3,
            body=make_nested_body(
                details={"fileDetails": {"fileId": "blur"}}, languages=languages
            ),
        ),
        fetch(4, feed="flat", body=make_flat_body(papildus_prasibas="<jira> 2 gad.")),
    ]
    ocr_rows = [
        (1, "poster", "old"),
        (2, "poster", "SQL"),
        (3, "blur", "x"),
        (4, "blur", None),
    ]
    ads_df = decode_valid_ads(make_df(spark, DETAIL_PAYLOADS, rows), with_texts=True)
    postings = by(
        to_postings(
            ads_df, make_df(spark, ATTACHMENT_TEXT, ocr_rows), make_taxonomy(spark)
        ),
        "seq",
    )

    descriptions = [postings[seq].description for seq in (1, 2, 3, 4)]
    assert descriptions == ["One  Two  SQL", "Go  SQL", "", None]
    assert postings[2].summarized_description.programming_languages == [
        "Python",
        "SQL",
        "Go",
    ]
    assert postings[3].summarized_description.languages == ["lv", "EN", "lv"]
    assert tuple(postings[4].summarized_description) == (
        [],
        [],
        2,
        [],
        ["Jira"],
        [],
        ["Development"],
    )


def test_body_cannot_escape_its_json_array_wrapper(spark):
    injections = [
        '],"x":[1',
        '],"x":[',
        "]}",
        "]}}",
        ']},"x":{"y":[',
        ']},"parts":{"y":[',
        ",null",
    ]
    ads_df = decode_details(
        make_payloads_df(
            spark, [make_nested_body() + suffix for suffix in ["", *injections]]
        )
    )
    assert [row.reason for row in ads_df.orderBy("seq").collect()] == [None] + [
        "bad_json"
    ] * 7

    bodies = enumerate('[{"id":1}]' + suffix for suffix in ["", *injections])
    pages_df = make_df(
        spark, LISTING_PAYLOADS, [page(n, feed="flat", body=body) for n, body in bodies]
    )
    assert collect_sorted(
        sightings(decode_distinct_pages(pages_df)).select("seq", "web_id")
    ) == [(0, "1")]


def test_split_rejects_writes_each_payload_once(spark, tmp_path):
    rows = [fetch(1), fetch(1), fetch(2, body="{cut"), fetch(3, http_status=503)]
    archive.split_rejects(make_df(spark, DETAIL_PAYLOADS, rows), str(tmp_path))
    assert collect_sorted(
        archive.read_split_payloads(spark, str(tmp_path)).select(
            "seq", "verdict", "body"
        )
    ) == [
        (1, "accepted", make_nested_body()),
        (2, "rejected", "{cut"),
        (3, "rejected", make_nested_body()),
    ]


def test_repeated_compaction_overwrites_the_archive(spark, tmp_path):
    bodies = ["a", "a", None, None, "", "a"]
    rows = [
        fetch(seq, website="", body=body, fetched_at=NOW + seq * DAY)
        for seq, body in enumerate(bodies)
    ]
    for _ in range(2):
        archive.compact_archive(
            make_df(spark, DETAIL_PAYLOADS, rows * 2), str(tmp_path)
        )
    compacted_df = archive.read_compacted_archive(spark, str(tmp_path)).select(
        "seq", "website", "body", "fetches"
    )
    assert collect_sorted(compacted_df) == [
        (0, "", "a", 2),
        (2, "", None, 2),
        (4, "", "", 1),
        (5, "", "a", 1),
    ]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 4

    archive.compact_archive(make_df(spark, DETAIL_PAYLOADS, rows[:1]), str(tmp_path))
    assert archive.read_compacted_archive(spark, str(tmp_path)).count() == 1


def test_attachment_worklist_derives_ocr_languages_from_the_ad(spark):
    def make_image_payload(seq, file_id, *iso_codes):
        details = {"fileDetails": {"fileId": file_id}}
        languages = [{"iso": code} for code in iso_codes]
        return fetch(
            seq,
            str(seq),
            body=make_nested_body(str(seq), details=details, languages=languages),
        )

    rows = [
        make_image_payload(1, "shared", "en"),
        make_image_payload(2, "shared", "lv"),
        make_image_payload(3, "single", "lv", "EN", None),
        make_image_payload(4, "read"),
        fetch(5, "5"),
    ]
    ocr_df = make_df(spark, ATTACHMENT_TEXT, [(1, "read", "")])
    worklist_df = images.attachment_worklist(
        make_df(spark, DETAIL_PAYLOADS, rows), ocr_df
    )
    assert collect_sorted(
        worklist_df.select("web_id", "ocr_languages", "has_text")
    ) == [
        ("1", "eng", False),
        ("2", "lav", False),
        ("3", "lav", False),
        ("4", "eng+lav", True),
    ]
