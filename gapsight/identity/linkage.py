"""Suggest the correct customer and item for orders whose keys are missing, unknown or wrong.

An item is *known* if it appears in the product contracts. Orders on known items provide candidate
*profiles*: serial, model, plan dates, customer, service unit and brand. An order that matches no
contract for its own item is scored against a profile by summing the weights of the matching fields.

The best-scoring other item is suggested. If the order's own item is known, the order may be a true
gap, so the other item must also cover it and outscore the own item, which is scored against its
other orders only.

An order can only match profiles that share its blocking key (``anchor``): its serial, or else its
model and plan dates. Small blocks are compared pairwise. Hot blocks avoid generating pairs: each
field combination that reaches the minimum score is a match key, for which the items are counted
and the two most frequent are kept. The highest-weighted key that yields an item gives the order's
best match among all items, however many share a value. Both strategies return the same result.

Spark's size estimates ignore the explode into match keys and day buckets, and how much materialized
rows expand in memory. The joins therefore use a merge hint, which prevents broadcasting either
side. Adaptive query execution replans the whole query whenever a stage completes, so intermediate
results are materialized every few joins to keep the plans small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapsight.functions.predicates import all_of, all_not_null, is_true
from gapsight.functions.text import clean_code, clean_serial
from gapsight.operators.interval_joins import FactStats
from gapsight.operators.lookup import Lookup
from gapsight.operators.similarity import find_one_edit_pairs
from gapsight.operators.skew import scan_keys, salted_join
from gapsight.plans.contracts import rename_to_order_keys
from gapsight.plans.orders import ITEM_KEY, ORDER_KEY, compute_item_stats
from gapsight.plans.verdicts import with_verdict
from gapsight.session import session_settings
from gapsight.sources.tables import load_orders_and_contracts
from gapsight.storage.scratch import materialize

# Score added by each matching field. Fields that are less likely to match by chance weigh more.
FIELD_WEIGHTS = {
    "serial": 8,
    "model": 4,
    "plan_dates": 4,
    "customer": 2,
    "unit": 1,
    "brand": 1,
}

# Penalty, relative to an exact match, for a serial of the same model at edit distance 1.
TYPO_PENALTY = 2

# Without the serial, both model and plan dates must match to reach this. Lower scores are noise.
MIN_SCORE = 10

# A block with more profiles than this is hot. This caps the pairwise comparisons per order.
HOT_BLOCK_THRESHOLD = 64

_SUGGESTED_KEY = ("suggested_customer_id", "suggested_item_suffix")

# A match key is a bitmask of its fields.
_FIELD_BITS = {field: 1 << i for i, field in enumerate(FIELD_WEIGHTS)}

# Lets Spark delete a materialized step's shuffle files without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def suggest_keys(service_orders: DataFrame, product_contracts: DataFrame) -> DataFrame:
    """Return one row per order, of any call type, whose item is unknown or uncovered on its date.

    Each row has the ``problem`` with the order's own key and that key's ``own_score``, if any.
    The remaining columns are null if there is no suggestion: the suggested key, its ``score``, the
    matching fields as ``evidence``, the number of ``tied_items`` with the same evidence (the most
    frequent one is suggested), and whether the suggestion ``closes_gap``.
    """
    item_stats = compute_item_stats(service_orders)
    product_contracts = product_contracts.hint("merge")
    with session_settings(service_orders.sparkSession, _SHUFFLE_CLEANUP_CONF):
        flagged_orders = _with_key_problem(
            _extract_match_fields(service_orders), product_contracts, item_stats
        )
        searches = materialize(_with_blocking_key(_build_searches(flagged_orders)))
        with_serial, without_serial = (
            materialize(
                _build_candidate_profiles(
                    flagged_orders.filter("known"), searches, by_serial
                )
            )
            for by_serial in (True, False)
        )
        matches = materialize(
            _find_best_matches(searches, with_serial.unionByName(without_serial))
        )

    rekeyed = matches.select(
        "*",
        "order.created_date",
        *(
            F.col("best")[name].alias(key)
            for name, key in zip(_SUGGESTED_KEY, ITEM_KEY)
        ),
    )
    closes_gap = ~F.col("is_gap")
    is_better = closes_gap & (F.col("best.score") > F.zeroifnull("own_score"))
    is_suggested = (F.col("order.problem") != "not_covered") | is_better
    suggestion = F.when(is_suggested, F.col("best").withField("closes_gap", closes_gap))
    fields = (*_SUGGESTED_KEY, "score", "evidence", "tied_items", "closes_gap")
    return with_verdict(rekeyed, product_contracts, item_stats).select(
        "order.*", "own_score", *(suggestion[name].alias(name) for name in fields)
    )


def _extract_match_fields(service_orders: DataFrame) -> DataFrame:
    plan_dates = ("plan_start_date", "plan_expire_date")
    return service_orders.select(
        *ORDER_KEY,
        clean_serial("item_serial_no").alias("serial"),
        clean_code("item_model_no").alias("model"),
        F.when(all_not_null(*plan_dates), F.struct(*plan_dates)).alias("plan_dates"),
        F.col("customer_id").alias("customer"),
        F.col("service_unit_no").alias("unit"),
        clean_code("brand_name").alias("brand"),
    )


def _with_key_problem(
    orders: DataFrame, product_contracts: DataFrame, item_stats: FactStats
) -> DataFrame:
    """Add a ``known`` flag for each row's item and the ``problem`` with its key, if any."""
    is_matched = F.col("has_identified_match") | F.col("has_unidentified_match")
    classified = with_verdict(orders, product_contracts, item_stats)
    classified = materialize(
        classified.select(*orders.columns, is_matched.alias("matched"))
    )

    # Matching a contract implies a known item, so only unmatched rows need the lookup.
    known_items = (
        rename_to_order_keys(product_contracts)
        .select(*ITEM_KEY, F.lit(True).alias("known"))
        .distinct()
    )
    unmatched = salted_join(
        classified.filter("NOT matched"),
        known_items,
        ITEM_KEY,
        "left",
        left_hot=item_stats.hot(ITEM_KEY),
    )
    problem = (
        F.when(F.isnull("customer_id"), "missing_customer")
        .when(F.isnull("order_item_suffix"), "missing_item")
        .when(F.isnull("known"), "unknown_item")
        .when(F.isnotnull("created_date"), "not_covered")
    )
    covered = classified.filter("matched").withColumn("known", F.lit(True))
    flagged = materialize(unmatched.withColumn("problem", problem))
    return flagged.unionByName(covered, allowMissingColumns=True).drop("matched")


def _build_searches(flagged_orders: DataFrame) -> DataFrame:
    """Build search rows for orders with a key problem: the original and each serial correction.

    An order with a serial is searched ``by_serial`` only, so it cannot match another appliance.
    """
    orders = flagged_orders.dropna(subset="problem").drop("known")
    orders = orders.withColumns(
        {"by_serial": F.isnotnull("serial"), "is_typo": F.lit(False)}
    )
    is_searched = F.bool_or(F.isnotnull("problem")).alias("is_searched")
    appliances = flagged_orders.groupBy("model", "serial").agg(is_searched).dropna()
    symmetric_pairs = F.array(
        F.struct("a.serial", "b.serial"), F.struct("b.serial", "a.serial")
    )
    typos = find_one_edit_pairs(
        appliances, ["model"], "serial", F.col("is_searched")
    ).select("a.model", F.inline(symmetric_pairs).alias("serial", "meant"))
    corrected = salted_join(
        orders, materialize(typos).hint("merge"), ["model", "serial"]
    )
    corrected = corrected.withColumns(
        {"serial": F.col("meant"), "is_typo": F.lit(True)}
    )
    return orders.unionByName(corrected.drop("meant")).distinct()


def _has_field(match_key: Column, field: str) -> Column:
    return match_key.bitwiseAND(_FIELD_BITS[field]) != 0


def _match_score(match_key: Column) -> Column:
    """Sum the weights of the fields in ``match_key`` and subtract any typo penalty."""
    weights = (
        F.when(_has_field(match_key, f), weight).otherwise(0)
        for f, weight in FIELD_WEIGHTS.items()
    )
    return sum(weights) - F.when(F.col("is_typo"), TYPO_PENALTY).otherwise(0)


def _with_blocking_key(df: DataFrame) -> DataFrame:
    """Add ``anchor``: a hash of the serial if ``by_serial``, else of the model and plan dates."""
    with_serial = F.when(F.isnotnull("serial"), F.xxhash64("serial"))
    without_serial = F.when(
        all_not_null("model", "plan_dates"), F.xxhash64("model", "plan_dates")
    )
    blocking_key = F.when(F.col("by_serial"), with_serial).otherwise(without_serial)
    return df.withColumn("anchor", blocking_key)


def _with_match_keys(df: DataFrame) -> DataFrame:
    """Explode to one row per usable ``match_key``, with the hash of its fields as ``value``.

    Rows flagged ``by_serial`` get the match keys that include the serial; other rows get the rest.
    """
    eligible_keys = [
        key
        for key in range(2 ** len(FIELD_WEIGHTS))
        if sum(
            weight
            for field, weight in FIELD_WEIGHTS.items()
            if key & _FIELD_BITS[field]
        )
        >= MIN_SCORE
    ]
    with_serial = F.lit([key for key in eligible_keys if key & _FIELD_BITS["serial"]])
    without_serial = F.lit(
        [key for key in eligible_keys if not key & _FIELD_BITS["serial"]]
    )
    keys = F.when(F.col("by_serial"), with_serial).otherwise(without_serial)
    match_key = F.col("match_key")
    fields = (
        F.when(_has_field(match_key, field), F.col(field)) for field in FIELD_WEIGHTS
    )
    return (
        df.withColumn("match_key", F.explode(keys))
        .filter(
            all_of(
                F.isnotnull(field) | ~_has_field(match_key, field)
                for field in FIELD_WEIGHTS
            )
        )
        .withColumn("value", F.xxhash64(match_key, *fields))
    )


def _occurrence_aggregates() -> list[Column]:
    return [
        F.sum("sightings").alias("sightings"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]


def _build_candidate_profiles(
    known_orders: DataFrame, searches: DataFrame, by_serial: bool
) -> DataFrame:
    """Return each profile in a searched block, with the minimum and maximum hash of its orders.

    ``sightings`` counts only rows that have no key problem themselves.
    """
    known_orders = known_orders.withColumn("by_serial", F.lit(by_serial))
    known_orders = known_orders.withColumn(
        "serial", F.when(F.col("by_serial"), F.col("serial"))
    )
    keyed = _with_blocking_key(known_orders).dropna(subset="anchor")
    search_keys = searches.filter(F.col("by_serial") == by_serial).select("anchor")
    candidates = salted_join(
        keyed, search_keys.distinct().hint("merge"), ["anchor"], "left_semi"
    )
    order_hash = F.xxhash64(*ORDER_KEY)
    is_valid = F.isnull("problem").cast("int")
    occurrences = candidates.withColumns(
        {"sightings": is_valid, "lowest": order_hash, "highest": order_hash}
    )
    return _with_blocking_key(
        occurrences.groupBy(*ITEM_KEY, *FIELD_WEIGHTS, "by_serial").agg(
            *_occurrence_aggregates()
        )
    )


def _aggregate_item_occurrences(profiles: DataFrame, probes: DataFrame) -> DataFrame:
    """Aggregate profile occurrences by item for each match key value in ``probes``."""
    keyed = _with_match_keys(profiles).select(
        "value", *ITEM_KEY, "sightings", "lowest", "highest"
    )
    probe_values = probes.select("value").distinct().hint("merge")
    matched = salted_join(keyed, probe_values, ["value"], "left_semi")
    return materialize(
        matched.groupBy("value", *ITEM_KEY).agg(*_occurrence_aggregates())
    )


def _get_top_items(occurrences: DataFrame) -> DataFrame:
    """Return each value's item count (``items``) and two most frequent items (``leaders``)."""
    item = F.struct(
        "sightings",
        *(F.col(key).alias(name) for key, name in zip(ITEM_KEY, _SUGGESTED_KEY)),
    )
    rank_window = Window.partitionBy("value").orderBy(
        *map(F.desc, ("sightings", *ITEM_KEY))
    )
    return (
        occurrences.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 2)
        .groupBy("value")
        .agg(F.collect_list(item).alias("leaders"))
        .join(
            occurrences.groupBy("value").agg(F.count("*").alias("items")).hint("merge"),
            "value",
        )
    )


def _is_other_item(item: Column) -> Column:
    return ~is_true(
        all_of(item[name] == F.col(key) for name, key in zip(_SUGGESTED_KEY, ITEM_KEY))
    )


def _is_seen_in_other_orders(min_hash: Column, max_hash: Column) -> Column:
    order_hash = F.xxhash64(*ORDER_KEY)
    return (min_hash != order_hash) | (max_hash != order_hash)


def _build_match_struct(match_key: Column, item: Column, tied_items: Column) -> Column:
    """Build a struct for a match with ``item``, ordered so that better matches compare greater."""
    fields = F.concat_ws(
        ",", *(F.when(_has_field(match_key, field), field) for field in FIELD_WEIGHTS)
    )
    return F.struct(
        _match_score(match_key).alias("score"),
        (-tied_items).alias("fewest_ties"),
        *(item[name].alias(name) for name in ("sightings", *_SUGGESTED_KEY)),
        F.concat_ws("_", F.when(F.col("is_typo"), "similar"), fields).alias("evidence"),
        tied_items.alias("tied_items"),
    )


def _select_match_result(
    df: DataFrame, own_score: Column, best_match: Column
) -> DataFrame:
    order = F.struct(*ORDER_KEY, "problem").alias("order")
    return df.select(order, own_score.alias("own_score"), best_match.alias("best"))


def _match_by_comparison(searches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match each search by pairwise comparison with the few profiles in its block."""
    renamed = profiles.withColumnsRenamed(dict(zip(ITEM_KEY, _SUGGESTED_KEY)))
    profile_struct = F.struct(*renamed.drop("anchor", "by_serial").columns)
    blocks = renamed.groupBy("anchor").agg(
        F.collect_list(profile_struct).alias("listed")
    )

    def compare_profile(profile: Column) -> Column:
        bits = (
            F.when(profile[field] == F.col(field), _FIELD_BITS[field]).otherwise(0)
            for field in FIELD_WEIGHTS
        )
        item = F.struct(*(profile[name].alias(name) for name in _SUGGESTED_KEY))
        stats = (
            profile[name].alias(name) for name in ("sightings", "lowest", "highest")
        )
        return F.struct(sum(bits).alias("match_key"), item.alias("item"), *stats)

    def score_own_item(candidate: Column) -> Column:
        is_eligible = ~_is_other_item(candidate["item"]) & _is_seen_in_other_orders(
            candidate["lowest"], candidate["highest"]
        )
        return F.when(is_eligible, _match_score(candidate["match_key"]))

    # No profile matches a superset of the best one's fields, so its ties have the same match key.
    def build_match(candidate: Column) -> Column:
        tied = F.filter("others", lambda x: x["match_key"] == candidate["match_key"])
        same_item = F.filter(tied, lambda x: x["item"] == candidate["item"])
        occurrences = F.aggregate(
            same_item["sightings"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        tied_items = F.size(F.array_distinct(tied["item"])).cast("long")
        return _build_match_struct(
            candidate["match_key"],
            candidate["item"].withField("sightings", occurrences),
            tied_items,
        )

    comparisons = F.transform("listed", compare_profile)
    joined = (
        salted_join(searches, blocks.hint("merge"), ["anchor"], "left")
        .withColumn(
            "fits",
            F.filter(comparisons, lambda c: _match_score(c["match_key"]) >= MIN_SCORE),
        )
        .withColumn("others", F.filter("fits", lambda c: _is_other_item(c["item"])))
    )
    own_scores = F.transform("fits", score_own_item)
    matches = F.transform("others", build_match)
    return _select_match_result(joined, F.array_max(own_scores), F.array_max(matches))


def _match_by_key_lookup(searches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join on match key values, returning one result per search and key that matches an item."""
    match_key = F.col("match_key")
    other_item = F.col("other")
    probes = (
        _with_match_keys(searches)
        .filter(_match_score(match_key) >= MIN_SCORE)
        .select(*ORDER_KEY, "problem", "match_key", "value", "is_typo")
    )
    occurrences = _aggregate_item_occurrences(profiles, probes)
    top_items = _get_top_items(occurrences).hint("merge")
    own_items = occurrences.hint("merge")
    (hot_values, hot_items), _ = scan_keys(probes, [["value"], ["value", *ITEM_KEY]])
    joined = salted_join(probes, top_items, ["value"], left_hot=hot_values)
    joined = salted_join(
        joined, own_items, ["value", *ITEM_KEY], "left", left_hot=hot_items
    )

    tied_items = F.col("items") - F.isnotnull("sightings").cast("int")
    return _select_match_result(
        joined.withColumn("other", F.array_max(F.filter("leaders", _is_other_item))),
        F.when(
            _is_seen_in_other_orders(F.col("lowest"), F.col("highest")),
            _match_score(match_key),
        ),
        F.when(
            other_item.isNotNull(),
            _build_match_struct(match_key, other_item, tied_items),
        ),
    )


def _best_per_order(results: DataFrame) -> DataFrame:
    return results.groupBy("order").agg(
        F.max("own_score").alias("own_score"), F.max("best").alias("best")
    )


def _find_best_matches(searches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each order's ``own_score`` and ``best`` other item, by score and then fewest ties."""
    block_sizes = profiles.groupBy("anchor").count()
    hot_blocks = Lookup(
        block_sizes.filter(F.col("count") > HOT_BLOCK_THRESHOLD).select("anchor")
    )
    results = _match_by_comparison(
        searches, hot_blocks.join(profiles, ["anchor"], "left_anti")
    )
    if hot_blocks:
        hot_inputs = (
            hot_blocks.join(df, ["anchor"], "left_semi") for df in (searches, profiles)
        )
        hot_results = _match_by_key_lookup(*map(materialize, hot_inputs))
        results = results.unionByName(materialize(_best_per_order(hot_results)))
    return _best_per_order(results)


def order_customer_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely customer and item for orders with missing or wrong keys."""
    return suggest_keys(*load_orders_and_contracts(spark, data_dir))
