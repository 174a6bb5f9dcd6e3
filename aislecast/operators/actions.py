"""Generate and score candidate actions, and select the best one for each context.

A context is one week of one store and product; an action is a price and a promotion pattern. Each context is
exploded into candidates within its partition, and map-side aggregation selects the best ones before any shuffle.
Candidates are scored once regardless of the number of objectives, and the full candidate set is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.functions.literals import nested_literal
from aislecast.functions.pricing import (
    any_promo,
    candidate_discount,
    penalised_score,
    predicted_revenue,
)
from aislecast.operators.patterns import (
    Pattern,
    expand_promo_patterns,
    is_eligible_pattern,
    pattern_array,
)
from aislecast.operators.scorers import Scorer
from aislecast.schemas import PATTERN, POLICY_SETTINGS, SERIES_KEY, to_ddl
from aislecast.session import task_count
from aislecast.settings import STANDARD_POLICY, PolicySettings

# Selecting the best candidates requires a sort within each task. This limit keeps it under 200 MB to avoid disk spill.
MAX_CANDIDATES_PER_TASK = 1_000_000


@dataclass(frozen=True, eq=False)
class ActionSpace:
    """Historical promotion patterns and a struct column of policy settings, which may vary by row."""

    patterns: Sequence[Pattern]
    settings: Column

    @classmethod
    def of(
        cls, patterns: Sequence[Pattern], settings: PolicySettings = STANDARD_POLICY
    ) -> "ActionSpace":
        """Create an action space that uses the same settings for every context."""
        values = {name: getattr(settings, name) for name in POLICY_SETTINGS}
        return cls(
            patterns, nested_literal(values, f"struct<{to_ddl(POLICY_SETTINGS)}>")
        )

    def expand_price_grid(self, contexts: DataFrame) -> DataFrame:
        """Explode contexts into one row per price multiplier within the discount cap.

        ``mult_rank`` is the multiplier's 1-based index in the configured list.
        """
        grid = contexts.select(
            "*",
            F.posexplode(self.settings["price_multipliers"]).alias(
                "mult_rank", "price_mult"
            ),
        )
        prices = with_candidate_price(
            grid.withColumn("mult_rank", F.col("mult_rank") + 1)
        )
        return prices.filter(self.is_within_cap(F.col("discount_rec")))

    def is_within_cap(self, discount: Column) -> Column:
        """Check whether a discount is within the cap.

        Compares unrounded doubles: with a cap of 0.30, multiplier 0.70 passes at base price 10.00 but fails at 2.99.
        """
        return discount <= self.settings["max_discount_pct"]

    def score_candidates(self, contexts: DataFrame, scorer: Scorer) -> DataFrame:
        """Generate and score every allowed price and promotion combination for each context."""
        prices = self.expand_price_grid(contexts)
        candidates = expand_promo_patterns(
            prices, self.patterns, self.settings["promo_combo_cap"]
        )
        return self.add_objectives(scorer(apply_action(candidates)))

    def add_objectives(self, predictions: DataFrame) -> DataFrame:
        """Add ``revenue_pred`` and ``score_penalised``. Both are null if the base price is missing."""
        revenue = predicted_revenue(F.col("units_pred"), F.col("price_rec"))
        penalties = self.settings["lambda_discount"], self.settings["lambda_promo"]
        score = penalised_score(
            revenue, F.col("discount_rec"), F.col("is_promo"), *penalties
        )
        return predictions.withColumns(
            {"revenue_pred": revenue, "score_penalised": score}
        )

    def spell_out(self, rows: DataFrame, bid: str) -> DataFrame:
        """Replace the ranking struct column named by ``bid`` with the columns of the candidate it encodes."""
        decoded = rows.withColumns(
            {
                "price_mult": F.element_at(
                    self.settings["price_multipliers"],
                    -F.col(f"{bid}.price_precedence"),
                ),
                "_pattern": F.element_at(
                    pattern_array(self.patterns), -F.col(f"{bid}.pattern_precedence")
                ),
            }
        )
        flattened = decoded.select(
            "*", "_pattern.*", f"{bid}.base_price", f"{bid}.units_pred"
        ).drop("_pattern", bid)
        return self.add_objectives(apply_action(with_candidate_price(flattened)))

    def allowed_prices(self) -> Column:
        """Count the multipliers that satisfy the discount cap at the row's base price."""
        base_price = F.col("base_price")
        return F.size(
            F.filter(
                self.settings["price_multipliers"],
                lambda multiplier: self.is_within_cap(
                    candidate_discount(base_price, base_price * multiplier)
                ),
            )
        )

    def offered_patterns(self) -> Column:
        """Count the eligible promotion patterns."""
        return F.size(
            F.filter(
                pattern_array(self.patterns),
                lambda pattern: is_eligible_pattern(
                    pattern["pattern_rank"],
                    self.patterns,
                    self.settings["promo_combo_cap"],
                ),
            )
        )


def repartition_contexts(
    contexts: DataFrame, candidates: int, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Repartition contexts by ``key``, deriving the partition count from the number of ``candidates``."""
    return contexts.repartition(
        task_count(contexts.sparkSession, candidates, MAX_CANDIDATES_PER_TASK), *key
    )


def with_candidate_price(rows: DataFrame) -> DataFrame:
    """Add ``price_rec`` and the unclipped ``discount_rec``, both derived from ``price_mult``."""
    price = F.col("base_price") * F.col("price_mult")
    return rows.withColumns(
        {
            "price_rec": price,
            "discount_rec": candidate_discount(F.col("base_price"), price),
        }
    )


def apply_action(candidates: DataFrame) -> DataFrame:
    """Set the model inputs derived from the candidate's price and flags. History features are unchanged."""
    return candidates.withColumns(
        {
            "price": F.col("price_rec"),
            "discount_pct": F.col("discount_rec"),
            "is_promo": any_promo(*PATTERN),
        }
    )


def bid(objective: str) -> Column:
    """Encode a candidate as a compact ranking struct, where better candidates compare greater.

    Ties are broken by the earlier multiplier, then by the more frequent pattern. Null objectives rank last, so the
    first candidate is selected if all are null.
    """
    return F.expr(
        f"struct({objective} AS objective, -mult_rank AS price_precedence, -pattern_rank AS pattern_precedence,"
        " base_price, units_pred)"
    )


def select_best_candidates(
    scored: DataFrame, *extra_cols: str, **rankings: Column
) -> DataFrame:
    """Return one row per context, with ``extra_cols`` and the maximum of each struct in ``rankings``."""
    return scored.groupBy(*SERIES_KEY, *extra_cols).agg(
        *[F.max(expr).alias(name) for name, expr in rankings.items()]
    )


def best_with_and_without_promo(scored: DataFrame, objective: str) -> DataFrame:
    """Return each context's best ``promoted`` and ``plain`` ranking structs, or null if it has no such candidate."""
    is_promo = F.col("is_promo") == 1
    ranking = bid(objective)
    return select_best_candidates(
        scored, promoted=F.when(is_promo, ranking), plain=F.when(~is_promo, ranking)
    )
