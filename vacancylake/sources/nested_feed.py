"""Schema and field extraction for the nested feed.

Each payload contains page properties with ads keyed by id and the board's own location lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.fields import is_hourly, normalize_salary_bounds
from vacancylake.sources.bodies import NESTED_FEED, with_parsed_body

# Two spaces, because each description section is padded with a space on both sides.
SECTION_SEPARATOR = "  "

# Read salary as VARIANT: as a string, a large unquoted decimal would use scientific notation.
_AD_FACTS_SCHEMA = """
    position: string,
    employerName: string,
    settings: struct<dateStart: string, dateTo: string, keywords: array<struct<value: string>>>,
    highlights: struct<
        location: struct<countryId: string, townId: string>,
        salaryFrom: variant, salaryTo: variant, ratePer: string, remoteWork: string>"""
_IMAGE_SCHEMA = "fileDetails: struct<fileId: string>"
_AD_TEXTS_SCHEMA = f"""
    skills: array<struct<value: string>>,
    languages: array<struct<iso: string>>,
    nativeTranslation: struct<content: string>,
    details: struct<standardDetails: array<struct<content: string>>, {_IMAGE_SCHEMA}>"""
_LOCATIONS_SCHEMA = """struct<
    countries: map<string, struct<iso: string>>,
    towns: array<struct<id: string, name: string>>>"""


def document_fields(with_texts: bool) -> str:
    """Return the DDL for the body fields read by ``facts`` and, optionally, ``texts``."""
    ad_schema = (
        f"{_AD_FACTS_SCHEMA}, {_AD_TEXTS_SCHEMA}" if with_texts else _AD_FACTS_SCHEMA
    )
    return f"pageProps: struct<vacancy: map<string, struct<{ad_schema}>>, locations: {_LOCATIONS_SCHEMA}>"


def extract_requested_ad(document: Column) -> Column:
    """Return the ad that matches the row's ``web_id``, ignoring any other ads on the page."""
    return F.try_element_at(document["pageProps"]["vacancy"], "web_id")


def facts(document: Column, ad: Column) -> dict[str, Column]:
    """Extract the ad's structured fields, leaving the remote flag and dates as strings.

    ``defect`` holds any validation error specific to this feed.
    """
    highlights = ad["highlights"]
    locations = document["pageProps"]["locations"]
    countries = locations["countries"]
    country_id = highlights["location"]["countryId"]
    towns = locations["towns"]
    town_id = highlights["location"]["townId"]
    salary_min, salary_max = normalize_salary_bounds(
        highlights["salaryFrom"].cast("string"), highlights["salaryTo"].cast("string")
    )
    is_known_country = F.map_contains_key(countries, country_id).eqNullSafe(True)
    return {
        "defect": (
            F.when(ad.isNull(), "id_not_in_payload").when(
                ~is_known_country, "unknown_country"
            )
        ),
        "title": ad["position"],
        "employer_name": ad["employerName"],
        "salary_min": salary_min,
        "salary_max": salary_max,
        "is_hourly_rate": is_hourly(highlights["ratePer"]),
        "remote": highlights["remoteWork"],
        "published": ad["settings"]["dateStart"],
        "expires": ad["settings"]["dateTo"],
        "country_code": F.try_element_at(countries, country_id)["iso"],
        "city_name": F.get(
            towns["name"], (F.array_position(towns["id"], town_id) - 1).cast("int")
        ),
    }


def texts(ad: Column) -> dict[str, Column]:
    """Extract the ad's raw text fields. A translation takes precedence over the original sections."""
    sections = F.array_remove(ad["details"]["standardDetails"]["content"], "")
    return {
        "keywords": F.concat_ws(
            " ", ad["settings"]["keywords"]["value"], ad["skills"]["value"]
        ),
        "languages": ad["languages"]["iso"],
        "markup": F.coalesce(
            ad["nativeTranslation"]["content"], F.concat_ws(SECTION_SEPARATOR, sections)
        ),
        "file_id": ad["details"]["fileDetails"]["fileId"],
    }


def may_reference_image(body: Column) -> Column:
    """Return whether a raw body contains ``fileId``, or Unicode escapes that could encode it."""
    has_escaped_letter = body.contains("\\u00") & body.rlike(r"\\u00[4-7]")
    return (body.contains("fileId") | has_escaped_letter).eqNullSafe(True)


def with_image_id(payloads_df: DataFrame) -> DataFrame:
    """Add the ``file_id`` of each payload's image, if any, parsing only that field."""
    schema = f"struct<pageProps: struct<vacancy: map<string, struct<details: struct<{_IMAGE_SCHEMA}>>>>>"
    file_id = extract_requested_ad(F.col("file_id"))["details"]["fileDetails"]["fileId"]
    return with_parsed_body(payloads_df, schema, "file_id", NESTED_FEED).withColumn(
        "file_id", file_id
    )
