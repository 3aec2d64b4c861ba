"""Acceptance rules for transfers and enrollments, expressed as ledger legs.

Money, seats and enrollment eligibility are all modeled as balances. An enrollment debits the price from the
student's account, one seat from the course, and the student's single enrollment slot for that course.
When balances are ``limited`` to what the students table can store, an account's headroom is also a balance.

An account is keyed by its ids and its era, which is null unless its balance was set by something other than a call.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from campusworks.functions.labels import first_matching_label
from campusworks.functions.numbers import from_hundredths, to_hundredths
from campusworks.operators.joins import lookup_join, semi_join_batch
from campusworks.operators.ledger import settle_calls
from campusworks.sources.schemas import MONEY
from campusworks.sources.scratch import checkpoint, materialize

TRANSFER, ENROLL = "transfer", "enroll"
BALANCE_TYPE = DecimalType(20, 2)
# Rejection reasons, indexed by the position of the leg with an insufficient balance.
_SHORTFALL_REASONS = ["low_balance", "no_seat", "already_enrolled", "balance_limit"]
MAX_BALANCE = Decimal(10**MONEY.precision - 1).scaleb(-MONEY.scale)
CALL_COLUMNS = (
    "call_id",
    "called_at",
    "service",
    "student_id",
    "other_student_id",
    "course_id",
)
_PAYER = ["student_id", "era"]
_PAYEE = ["other_student_id", "other_era"]


def _build_leg(
    account_type: str,
    key_columns: list[str],
    opening: Column,
    delta: Column,
    needs_cover: bool | Column = True,
) -> Column:
    return F.struct(
        F.concat_ws(":", *key_columns, F.lit(account_type)).alias("account"),
        to_hundredths(opening.cast(BALANCE_TYPE)).alias("opening"),
        to_hundredths(delta).alias("delta"),
        F.when(F.lit(needs_cover), -to_hundredths(delta)).alias("need"),
    )


def _build_headroom_leg(
    key_columns: list[str],
    balance_column: str,
    balance_delta: Column,
    needs_cover: bool | Column,
) -> Column:
    return _build_leg(
        "room",
        key_columns,
        F.lit(MAX_BALANCE) - F.col(balance_column),
        -balance_delta,
        needs_cover,
    )


def _build_proposal(
    calls: DataFrame,
    amount: Column,
    rejection_rules: dict[str, Column],
    legs: list[Column],
) -> DataFrame:
    proposal_columns = [
        amount.cast("decimal(12,2)").alias("amount"),
        first_matching_label(rejection_rules).alias("refusal"),
    ]
    return calls.select(
        *CALL_COLUMNS,
        "standing_balance",
        *proposal_columns,
        F.array(*legs).alias("legs"),
    )


def _with_null_eras(calls: DataFrame, *era_columns: str) -> DataFrame:
    return calls.withColumns(dict.fromkeys(era_columns, F.lit(None).cast("long")))


def enrich_transfer_calls(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich transfer calls with ``balance``, ``other_balance`` and flags for whether each student exists."""
    balances = accounts.select("student_id", "balance")
    calls = lookup_join(
        _with_null_eras(calls, "era", "other_era"),
        balances,
        "student_id",
        "known_source",
    )
    return lookup_join(
        calls,
        balances.toDF("other_student_id", "other_balance"),
        "other_student_id",
        "known_target",
    )


def propose_transfers(calls: DataFrame, limited: bool) -> DataFrame:
    """Build ``legs`` for enriched transfer calls, setting ``refusal`` when a balance-independent check fails.

    A call with a ``standing_balance`` is known to be funded, and that value is the payer's resulting balance.
    """
    amount = F.col("amount")
    rejection_rules = {
        "missing_input": F.col("student_id").isNull()
        | F.col("other_student_id").isNull()
        | amount.isNull(),
        "unknown_source": ~F.col("known_source"),
        "unknown_target": ~F.col("known_target"),
        "bad_amount": amount <= 0,
    }
    debit = _build_leg(
        "money",
        _PAYER,
        F.col("balance"),
        -amount,
        needs_cover=F.col("standing_balance").isNull(),
    )
    credit = _build_leg(
        "money", _PAYEE, F.col("other_balance"), amount, needs_cover=False
    )
    is_different_student = F.col("student_id") != F.col("other_student_id")
    headroom_legs = [
        _build_headroom_leg(_PAYER, "balance", -amount, needs_cover=False),
        _build_headroom_leg(_PAYEE, "other_balance", amount, is_different_student),
    ]
    return _build_proposal(
        calls,
        amount,
        rejection_rules,
        [debit, credit, *(headroom_legs if limited else [])],
    )


def enrich_enrollment_calls(
    calls: DataFrame, accounts: DataFrame, courses: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Enrich enrollment calls with ``balance``, ``price``, ``seats`` and an ``enrolled`` flag."""
    join_keys = ["student_id", "course_id"]
    existing = materialize(
        semi_join_batch(enrollments.select(join_keys), calls, join_keys).distinct()
    )
    calls = lookup_join(
        _with_null_eras(calls, "era", "place_era"), existing, join_keys, "enrolled"
    )
    calls = lookup_join(
        calls, accounts.select("student_id", "balance"), "student_id", "known_student"
    )
    return lookup_join(
        calls,
        courses.select("course_id", "price", "seats"),
        "course_id",
        "known_course",
    )


def enrollment_rejection_rules() -> dict[str, Column]:
    """Return the enrollment rejection rules that are independent of other calls, in priority order."""
    return {
        "missing_input": F.col("student_id").isNull() | F.col("course_id").isNull(),
        "unknown_student": ~F.col("known_student"),
        "unknown_course": ~F.col("known_course"),
        "no_price": F.col("price").isNull(),
    }


def propose_enrollments(calls: DataFrame, limited: bool) -> DataFrame:
    """Build ``legs`` for enriched enrollment calls, setting ``refusal`` when a balance-independent check fails."""
    fee_leg = _build_leg("money", _PAYER, F.col("balance"), -F.col("price"))
    seat_leg = _build_leg(
        "seats", ["course_id"], F.coalesce("seats", F.lit(0)), F.lit(-1)
    )
    available_slots = F.when(F.col("enrolled"), 0).otherwise(1)
    slot_leg = _build_leg(
        "place", ["student_id", "course_id", "place_era"], available_slots, F.lit(-1)
    )
    headroom_legs = (
        [_build_headroom_leg(_PAYER, "balance", -F.col("price"), F.col("price") < 0)]
        if limited
        else []
    )
    return _build_proposal(
        calls,
        F.col("price"),
        enrollment_rejection_rules(),
        [fee_leg, seat_leg, slot_leg, *headroom_legs],
    )


def settle_proposals(proposals: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to each proposal, as if the calls were processed sequentially in timestamp order.

    Accepted calls also get ``balance_after`` (the student's balance) and ``target_after`` (the recipient's
    balance or the course's remaining seats).
    """
    proposals = checkpoint(proposals)
    legs = proposals.filter(F.col("refusal").isNull()).select(
        "call_id", "called_at", F.posexplode("legs")
    )
    settled = settle_calls(
        legs.select("call_id", "called_at", F.col("pos").alias("leg_no"), "col.*")
    )

    def balance_after_leg(leg_no: int) -> Column:
        balance = F.when(
            F.col("accepted") & (F.col("leg_no") == leg_no),
            F.col("before") + F.col("delta"),
        )
        return from_hundredths(F.max(balance), BALANCE_TYPE.precision)

    outcomes = settled.groupBy("call_id").agg(
        F.min(F.when(F.col("before") < F.col("need"), F.col("leg_no"))).alias(
            "short_leg"
        ),
        balance_after_leg(0).alias("after_debit"),
        balance_after_leg(1).alias("target_after"),
    )
    is_self_transfer = (F.col("service") == TRANSFER) & (
        F.col("student_id") == F.col("other_student_id")
    )
    after_debit = F.coalesce("standing_balance", "after_debit")
    return proposals.join(outcomes, "call_id", "left").select(
        *CALL_COLUMNS,
        "amount",
        F.coalesce(
            "refusal", F.get(F.lit(_SHORTFALL_REASONS), "short_leg"), F.lit("accepted")
        ).alias("verdict"),
        F.when(is_self_transfer, F.col("target_after"))
        .otherwise(after_debit)
        .alias("balance_after"),
        "target_after",
    )
