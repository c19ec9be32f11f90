"""Schema and field extraction for the flat feed: one JSON object per ad, with Latvian keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancylake.functions.fields import parse_address, parse_salary_range

# Read salary as VARIANT: as a string, a large unquoted decimal would use scientific notation.
_FACTS_SCHEMA = """
    profesija: string,
    uznemums: string,
    adrese: string,
    alga_no_lidz: variant,
    ir_attalinati_veicams_darbs: string,
    publicesanas_datums: string,
    aktuala_lidz: string"""
_TEXTS_SCHEMA = """
    datorprasmes: array<struct<nosaukums: string>>,
    esco_prasmes: array<struct<nosaukums: string>>,
    papildus_prasibas: string,
    darba_apraksts: string,
    valodu_zinasanas: array<struct<valoda: string>>"""


def document_fields(with_texts: bool) -> str:
    """Return the DDL for the body fields read by ``extract_facts`` and, optionally, ``texts``."""
    return f"{_FACTS_SCHEMA}, {_TEXTS_SCHEMA}" if with_texts else _FACTS_SCHEMA


def extract_facts(ad: Column) -> dict[str, Column]:
    """Extract the ad's structured fields, leaving the remote flag and dates as strings.

    This feed has no pay period.
    """
    salary_min, salary_max = parse_salary_range(ad["alga_no_lidz"].cast("string"))
    country, city = parse_address(ad["adrese"])
    return {
        "title": ad["profesija"],
        "employer_name": ad["uznemums"],
        "salary_min": salary_min,
        "salary_max": salary_max,
        "remote": ad["ir_attalinati_veicams_darbs"],
        "published": ad["publicesanas_datums"],
        "expires": ad["aktuala_lidz"],
        "country_code": country,
        "city_name": city,
    }


def texts(ad: Column) -> dict[str, Column]:
    """Extract the ad's raw text fields. This feed has no images."""
    skills = ad["datorprasmes"]["nosaukums"], ad["esco_prasmes"]["nosaukums"]
    return {
        "keywords": F.concat_ws(" ", *skills, ad["papildus_prasibas"]),
        "languages": ad["valodu_zinasanas"]["valoda"],
        "markup": ad["darba_apraksts"],
    }
