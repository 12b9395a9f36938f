"""Predict which ticket holders will sign in at the door."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import match_key
from tablemates.models.logistic import LogisticModel
from tablemates.operators.audience import filter_door_signins
from tablemates.operators.sales import ticket_count
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import materialize

# Target-encoded columns and their smoothing weights, as pseudo-counts of bookings at the overall attendance rate.
FEATURE_SMOOTHING = {"buyer": 3, "ticket_name": 50, "chapter": 200}
BOOKING_FEATURES = {
    "is_paid": "price_cents > 0",
    "log_price": "log1p(greatest(price_cents, 0))",
    "log_tickets": "log1p(greatest(n_tickets, 0))",
    "log_lead": "log1p(greatest(lead_days, 0))",
    "booked_afterwards": "lead_days < 0",
}


def bookings_with_outcome(order_lines: DataFrame, guests: DataFrame) -> DataFrame:
    """Return one booking per event and buyer, labelled with ``came``: 1 if they signed in, else 0."""
    bookings = (
        order_lines.filter("buyer IS NOT NULL")
        .groupBy("event_id", "buyer", "event_day", "chapter")
        .agg(
            F.min("ticket_name").alias("ticket_name"),
            F.max("price_cents").alias("price_cents"),
            F.sum(ticket_count()).alias("n_tickets"),
            F.min("lead_days").alias("lead_days"),
        )
    )
    signins = (
        filter_door_signins(guests)
        .select("event_id", match_key("email_address").alias("buyer"))
        .distinct()
    )
    return bookings.join(
        signins.withColumn("came", F.lit(1)), ["event_id", "buyer"], "left"
    ).fillna({"came": 0})


@dataclass(frozen=True)
class TurnoutModel:
    """Logistic regression on booking features and historical attendance by buyer, ticket type and chapter.

    ``history`` has one row per ``trait`` and ``value``, with its booking count, attendance count and the overall rate.
    """

    regression: LogisticModel
    history: DataFrame

    @classmethod
    def fit(cls, bookings: DataFrame) -> "TurnoutModel":
        """Fit the model on labelled bookings."""
        stack_args = ", ".join(
            f"'{col_name}', {col_name}" for col_name in FEATURE_SMOOTHING
        )
        history = materialize(
            bookings.selectExpr(
                f"stack({len(FEATURE_SMOOTHING)}, {stack_args}) AS (trait, value)",
                "came",
            )
            .groupBy("trait", "value")
            .agg(F.count("*").alias("n_booked"), F.sum("came").alias("n_came"))
            .withColumn("overall_rate", bookings.agg(F.avg("came")).scalar())
        )
        features = [
            *BOOKING_FEATURES,
            *(f"{col_name}_turnout" for col_name in FEATURE_SMOOTHING),
        ]
        return cls(
            LogisticModel.fit(
                _with_features(bookings, history, in_history=True), features, "came"
            ),
            history,
        )

    def score(self, bookings: DataFrame) -> DataFrame:
        """Add ``show_probability`` to bookings that were not in the training data."""
        featurized = _with_features(bookings, self.history, in_history=False)
        return featurized.select(
            *bookings.columns, self.regression.probability().alias("show_probability")
        )


def _with_features(
    bookings: DataFrame, history: DataFrame, in_history: bool
) -> DataFrame:
    for col_name, smoothing in FEATURE_SMOOTHING.items():
        category_stats = (
            history.filter(F.col("trait") == col_name)
            .drop("trait")
            .withColumnRenamed("value", col_name)
        )
        # Buyers have few bookings, so use leave-one-out encoding during training to avoid target leakage.
        excess_rate = _excess_attendance_rate(
            smoothing, leave_own_out=in_history and col_name == "buyer"
        )
        joined = skew_join(bookings, category_stats, col_name, "left").withColumn(
            f"{col_name}_turnout", excess_rate
        )
        bookings = joined.drop("n_booked", "n_came", "overall_rate")
    return bookings.withColumns(
        {name: F.expr(sql) for name, sql in BOOKING_FEATURES.items()}
    )


def _excess_attendance_rate(smoothing: int, leave_own_out: bool) -> Column:
    booked_sql, attended_sql = (
        ("(n_booked - 1)", "(n_came - came)")
        if leave_own_out
        else ("n_booked", "n_came")
    )
    return F.expr(
        f"({attended_sql} - {booked_sql} * overall_rate) / ({booked_sql} + {smoothing})"
    )
