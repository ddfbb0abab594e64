"""Stage customers with normalized country names and personal details removed."""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import (
    clean_label,
    first_match,
    is_in,
    mapped,
    month_start,
    named,
    utc_date,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.staging.settings import is_paid, signup_channel, filter_to_cutoff

OTHER = "Other"
MIN_MARKET_SIZE = 50

# Maps local country spellings to their English names.
COUNTRY_ALIASES = {
    "Brasil": "Brazil",
    "Deutschland": "Germany",
    "España": "Spain",
    "Espana": "Spain",
}

# The sales regions and their countries.
REGIONS = {
    "North America": ("United States",),
    "Asia Pacific": ("China", "South Korea", "Japan", "Australia"),
    "Latin America": ("Brazil", "Colombia"),
    "Europe": (
        "United Kingdom",
        "France",
        "Germany",
        "Spain",
        "Belgium",
        "Poland",
        "Austria",
    ),
}

# Salt buckets for the skewed country join: a few countries account for nearly all customers.
_COUNTRY_SALTS = 512


def stage_users(raw_users: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Return one row per customer. Countries below `MIN_MARKET_SIZE` share the Other market."""
    users = (
        filter_to_cutoff(raw_users, config)
        .selectExpr("*", f"{clean_label('country')} AS spelling")
        .selectExpr(
            "*", f"coalesce({mapped('spelling', COUNTRY_ALIASES)}, spelling) AS english"
        )
        # Deduplicate after cleaning so a downstream region filter does not repeat the cleaning.
        .dropDuplicates(["id"])
        .selectExpr(
            "id AS user_id",
            "age",
            f"{clean_label('gender')} AS gender",
            "english AS country",
            "state",
            "city",
            "postal_code",
            "latitude",
            "longitude",
            "created_at AS signup_ts",
            f"{utc_date('created_at')} AS signup_date",
            f"{month_start('signup_date')} AS signup_cohort_month",
            f"{signup_channel('traffic_source')} AS signup_channel",
            f"{is_paid('signup_channel')} AS signup_channel_is_paid",
        )
    )
    salted_users = users.selectExpr(
        "*", f"pmod(hash(user_id), {_COUNTRY_SALTS}) AS salt"
    )
    markets = (
        salted_users.groupBy("country", "salt")
        .agg(*named(customers="sum(count(*)) OVER (PARTITION BY country)"))
        .filter(f"customers >= {MIN_MARKET_SIZE}")
        # Provably unique join keys let Spark eliminate the join when `market` is unused.
        .dropDuplicates(["country", "salt"])
        .selectExpr("country", "salt", "country AS market")
    )
    region = first_match(
        {name: is_in("country", countries) for name, countries in REGIONS.items()},
        OTHER,
    )
    return lookup_join(salted_users, markets, "salt", "country").selectExpr(
        *users.columns, f"coalesce(market, '{OTHER}') AS market", f"{region} AS region"
    )
