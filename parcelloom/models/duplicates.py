"""Entity resolution for web accounts that belong to the same person.

Accounts are compared on six fields, normalized to tolerate common variations and single-character
typos. An unsupervised Fellegi-Sunter model learns which agreement patterns indicate a match, and
agreement on a frequent value, such as a placeholder phone number, is down-weighted. The model is
fitted on all account pairs without materializing them: the number of pairs that agree on a set of
fields is derived from the group sizes for those fields.
"""

from collections.abc import Iterable, Mapping
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import dialable_phone, is_valid_email
from parcelloom.operators.graphs import connected_components, find_roots
from parcelloom.operators.joins import lookup_join, with_group_totals
from parcelloom.operators.typos import find_one_edit_pairs
from parcelloom.sources.sinks import write_parquet
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize, resolve_output_folder

MATCH_FIELDS = (
    "last_name",
    "first_name",
    "email",
    "phone",
    "postal_code",
    "billing_address_id",
)
PERSONAL_FIELDS = ("first_name", "email")
TYPO_PRONE_FIELDS = ("last_name", "first_name", "email")

# A spelling used by several accounts is a typo only if a similar one is this many times as common.
TYPO_RATIO = 10
MIN_TYPO_LENGTH = 4

# Each subset of fields is encoded as a bit mask over MATCH_FIELDS.
_FIELD_MASKS = range(2 ** len(MATCH_FIELDS))


def _decode_field_mask(mask: int) -> list[str]:
    return [name for bit, name in enumerate(MATCH_FIELDS) if mask >> bit & 1]


def _fold_case_and_accents(text_col: str) -> Column:
    return F.translate(
        F.lower(text_col), "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy"
    )


def _normalize_name(name_col: str) -> Column:
    """Reduce a name to lowercase letters, removing particles, accents and doubled letters."""
    letters = F.regexp_replace(
        _fold_case_and_accents(name_col), r"\b(?:d|l|de|du|des|la|le|van)[' ]|\P{L}", ""
    )
    return F.nullif(F.regexp_replace(letters, r"(.)(?=\1)", ""), F.lit(""))


def extract_match_fields(users: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each account's `id` and normalized fields, with missing or placeholder values as null."""
    email = F.regexp_replace(
        _fold_case_and_accents("email"), r"\s|\+[^@]*(?=@)|[._-](?=[^@]*@)", ""
    )
    phone_digits = F.regexp_replace(
        F.regexp_replace("phone", r"^\s*(\+|00)33", "0"), r"\D", ""
    )
    return lookup_join(users, addresses, {"billing_address_id": "id"}).select(
        "id",
        _normalize_name("last_name").alias("last_name"),
        _normalize_name("first_name").alias("first_name"),
        F.when(is_valid_email(email), email).alias("email"),
        dialable_phone(phone_digits).alias("phone"),
        F.col("postal_code").try_cast("int").alias("postal_code"),
        "billing_address_id",
    )


def _find_typo_corrections(counts: DataFrame) -> DataFrame:
    """Map each likely typo (`node`) in the spelling counts to its correction (`root`).

    A spelling is a typo if it is one edit from a much more frequent spelling, or occurs once and is
    one edit from any other. This avoids merging similar names, such as Louis and Louise. Spellings
    with different digits are never merged.
    """
    pairs = find_one_edit_pairs(
        *[counts.drop("count").toDF(name) for name in ("node", "parent")]
    )
    digits = [F.regexp_replace(side, r"\D", "") for side in ("node", "parent")]
    pairs = pairs.filter(digits[0] == digits[1])
    for side in ("node", "parent"):
        pairs = lookup_join(pairs, counts.toDF(side, f"{side}_uses"), side)
    node, parent = (
        F.struct(F.col(f"{side}_uses").alias("uses"), F.col(side).alias("spelling"))
        for side in ("node", "parent")
    )
    is_typo = (parent > node) & (
        (node.uses == 1) | (node.uses * TYPO_RATIO <= parent.uses)
    )
    corrections = (
        pairs.filter(is_typo)
        .groupBy("node")
        .agg(F.max(parent).spelling.alias("parent"))
    )
    return find_roots(materialize(corrections))


def correct_typos(accounts: DataFrame) -> DataFrame:
    """Replace misspelled names and email addresses with their most likely corrections."""
    # Prefix each spelling with its field index so corrections never cross fields.
    tagged = {
        name: F.concat(F.lit(str(tag)), name)
        for tag, name in enumerate(TYPO_PRONE_FIELDS)
    }
    spellings = accounts.select(F.explode(F.array(*tagged.values())).alias("spelling"))
    counts = (
        spellings.filter(F.length("spelling") > MIN_TYPO_LENGTH)
        .groupBy("spelling")
        .count()
    )
    corrections = _find_typo_corrections(materialize(counts)).select("node", "root")
    for name, spelling in tagged.items():
        joined = lookup_join(accounts.withColumn("node", spelling), corrections, "node")
        corrected_value = F.coalesce(F.substr("root", F.lit(2)), name)
        accounts = joined.withColumn(name, corrected_value).drop("node", "root")
    return accounts


def _is_field_selected(field_name: str) -> Column:
    return F.getbit("traits", F.lit(MATCH_FIELDS.index(field_name))) == 1


def _build_match_keys(accounts: DataFrame, field_masks: Iterable[int]) -> DataFrame:
    """Build a `shared` key per account and field mask (`traits`) whose fields are all non-null."""
    exploded = accounts.withColumn("traits", F.explode(F.lit(list(field_masks))))
    for name in MATCH_FIELDS:
        exploded = exploded.filter(~_is_field_selected(name) | F.isnotnull(name))
    key_cols = [
        F.when(_is_field_selected(name), F.col(name)).alias(name)
        for name in MATCH_FIELDS
    ]
    return exploded.withColumn("shared", F.struct(*key_cols))


def count_agreements(profiles: DataFrame) -> dict[int, float]:
    """For each field mask, count the pairs of distinct profiles agreeing on at least those fields.

    A profile shared by `count` accounts also contributes log2(`count`) pairs. Frequent profiles are
    down-weighted because they are more likely test or guest accounts than typical duplicates.
    """
    return dict(
        _build_match_keys(profiles, _FIELD_MASKS)
        .groupBy("traits", F.xxhash64("shared"))
        .agg(F.count("*").alias("size"), F.sum(F.log2("count")).alias("own_pairs"))
        .groupBy("traits")
        .agg(F.sum(F.col("size") / 2 * (F.col("size") - 1) + F.col("own_pairs")))
        .collect()
    )


def estimate_pair_counts(
    agreements: Mapping[int, float], iterations: int = 200
) -> np.ndarray:
    """Estimate the number of matches and pairs of relatives for each exact agreement pattern.

    Runs expectation-maximization over three latent classes: matches, relatives and unrelated pairs.
    Relatives share a name, a location and possibly a phone, and would otherwise be false matches.
    Fields agree independently within each class. A weak prior stabilizes estimates on small inputs.
    """
    pair_counts = np.array([agreements.get(mask, 0.0) for mask in _FIELD_MASKS])
    patterns = np.array(
        [
            [name in _decode_field_mask(mask) for name in MATCH_FIELDS]
            for mask in _FIELD_MASKS
        ]
    )
    # Use inclusion-exclusion to convert counts from "at least these fields" to "exactly these".
    for has_field in patterns.T:
        pair_counts[~has_field] -= pair_counts[has_field]
    pair_counts = np.maximum(pair_counts, 0)

    # One row per class. Matches must agree on a personal field, and relatives must not.
    num_agreeing = patterns.sum(axis=1)
    has_personal = patterns[
        :, [MATCH_FIELDS.index(name) for name in PERSONAL_FIELDS]
    ].any(axis=1)
    allowed = np.array(
        [
            has_personal & (num_agreeing >= 2),
            ~has_personal & (num_agreeing >= 1),
            num_agreeing >= 0,
        ]
    )
    posteriors = np.array(
        [
            has_personal & (num_agreeing >= 3),
            ~has_personal & (num_agreeing >= 2),
            num_agreeing < 2,
        ]
    )
    prior_rates = np.array([[0.8], [0.5], [0.1]])
    for _ in range(iterations):
        class_sizes = (posteriors * pair_counts).sum(axis=1, keepdims=True)
        rates = (
            ((posteriors * pair_counts) @ patterns + 2 * prior_rates)
            / (class_sizes + 2)
        )[:, None, :]
        expected = (
            allowed
            * (class_sizes + 1)
            * np.where(patterns, rates, 1 - rates).prod(axis=2)
        )
        posteriors = expected / expected.sum(axis=0)
    return expected[:2]


def derive_matching_rules(
    agreements: Mapping[int, float], threshold: float
) -> dict[int, float]:
    """Map each field mask that can yield a match to its maximum chance-agreement probability.

    This is the probability that two unrelated accounts agree on the given values. Above the rule's
    limit, coincidental agreements push the match probability below `threshold`.
    """
    matches, relatives = estimate_pair_counts(agreements)
    limits = (matches * (1 / threshold - 1) - relatives) / max(agreements.get(0, 0), 1)
    return {mask: limit for mask, limit in enumerate(limits.tolist()) if limit > 0}


def _select_rare_match_keys(
    accounts: DataFrame, profiles: DataFrame, rules: Mapping[int, float]
) -> DataFrame:
    """Return the rows of `_build_match_keys` whose values are rare enough to satisfy their rule."""
    profile_count = max(profiles.count(), 1)
    for name in MATCH_FIELDS:
        frequency = F.greatest(F.count("*") - 1, F.lit(1)) / profile_count
        value_stats = profiles.groupBy(name).agg(
            frequency.alias(f"{name}_chance"), F.sum("count")
        )
        repeated_values = value_stats.filter(F.col("sum(count)") > 1).drop("sum(count)")
        accounts = lookup_join(accounts, repeated_values, name)
    chance = prod(
        F.when(_is_field_selected(n), F.col(f"{n}_chance")).otherwise(1)
        for n in MATCH_FIELDS
    )
    limits = F.lit([rules.get(mask, 0.0) for mask in _FIELD_MASKS])
    satisfies_rule = (chance <= limits[F.col("traits")]) | (
        F.col("traits") == _FIELD_MASKS[-1]
    )
    return _build_match_keys(accounts, {*rules, _FIELD_MASKS[-1]}).filter(
        satisfies_rule
    )


def duplicate_user_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Assign each web account a `person_id`, the lowest id among that person's accounts.

    Exactly one row per person has `is_primary` set. The learned rules are written to `output`: the
    fields that must agree, and how rare their values must be.
    """
    users, addresses = (
        read_table(spark, data_dir, name) for name in ("web_users", "addresses")
    )
    accounts = materialize(
        correct_typos(materialize(extract_match_fields(users, addresses)))
    )
    profiles = materialize(accounts.groupBy(*MATCH_FIELDS).count())
    rules = derive_matching_rules(count_agreements(profiles), threshold)
    rule_rows = [(_decode_field_mask(mask), limit) for mask, limit in rules.items()]
    write_parquet(
        spark.createDataFrame(
            rule_rows, "traits array<string>, max_chance double"
        ).coalesce(1),
        resolve_output_folder(spark, output, "duplicate_user_matching"),
    )
    match_keys = materialize(
        _select_rare_match_keys(accounts, profiles, rules).select("id", "shared")
    )
    duplicates = connected_components(match_keys, "id", "shared")
    resolved_accounts = accounts.join(duplicates, "id", "left").select(
        "id",
        F.coalesce("component", "id").alias("person_id"),
        F.isnull("component").alias("is_primary"),
    )
    return with_group_totals(
        resolved_accounts, "person_id", F.count("*").alias("account_count")
    )
