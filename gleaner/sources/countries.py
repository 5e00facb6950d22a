"""Lookup tables that map ``tld`` to ``country``, with one row per TLD."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gleaner.sources.tables import SCHEMAS

# ISO 3166 codes excluded from the lookup, all assigned in 2007 or later.
UNLISTED_CODES = ("bq", "cw", "mf", "ss", "sx")

# TLDs with no current ISO code, and overrides for the JVM's country names.
COUNTRY_NAMES = {
    "ac": "Ascension Island",
    "an": "Netherlands Antilles",
    "cat": "Catalonia",
    "cz": "Czech Republic",
    "eu": "European Union",
    "su": "Soviet Union",
    "tp": "East Timor",
    "uk": "United Kingdom",
    "yu": "Yugoslavia",
}

# Internationalized country-code TLDs, keyed by the same country's ASCII TLD.
NATIVE_SCRIPT_TLDS = {
    "ae": ["امارات"],
    "am": ["հայ"],
    "bd": ["বাংলা"],
    "bg": ["бг"],
    "by": ["бел"],
    "cn": ["中国"],
    "dz": ["الجزائر"],
    "eg": ["مصر"],
    "eu": ["ею"],
    "ge": ["გე"],
    "gr": ["ελ"],
    "hk": ["香港"],
    "in": ["ভারত", "ভাৰত"],
    "ir": ["ایران"],
    "jo": ["الاردن"],
    "kr": ["한국"],
    "kz": ["қаз"],
    "lk": ["ලංකා"],
    "ma": ["المغرب"],
    "mk": ["мкд"],
    "mn": ["мон"],
    "mo": ["澳門"],
    "my": ["مليسيا"],
    "om": ["عمان"],
    "pk": ["پاکستان"],
    "ps": ["فلسطين"],
    "qa": ["قطر"],
    "rs": ["срб"],
    "ru": ["рф"],
    "sa": ["السعودية"],
    "sd": ["سودان"],
    "sg": ["新加坡"],
    "sy": ["سوريا"],
    "th": ["ไทย"],
    "tn": ["تونس"],
    "tw": ["台灣"],
    "ua": ["укр"],
    "ye": ["اليمن"],
}


def read_countries(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the Parquet lookup table at ``path``, or return the built-in one if no path is given."""
    if path is None:
        return built_in_countries(spark)
    return spark.read.schema(SCHEMAS["country_tlds"]).parquet(path)


def built_in_countries(spark: SparkSession) -> DataFrame:
    """Build the lookup from the JVM's ISO 3166 codes and English names, plus the TLDs above."""
    locale = spark._jvm.java.util.Locale
    english = locale.ENGLISH
    names = {
        code.lower(): locale("", code).getDisplayCountry(english)
        for code in locale.getISOCountries()
        if code.lower() not in UNLISTED_CODES
    } | COUNTRY_NAMES
    idn_lookup = {
        tld: names[code] for code, tlds in NATIVE_SCRIPT_TLDS.items() for tld in tlds
    }
    lookup = names | idn_lookup
    # Unlike a list, an Arrow table gives Spark a size estimate, so the lookup gets broadcast.
    return spark.createDataFrame(
        pa.table({"tld": list(lookup), "country": list(lookup.values())})
    )
