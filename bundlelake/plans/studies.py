"""Data for medical studies: conditions without identities, their course over time, and which go together.

One patient id can own a large share of all condition rows.  All counts first reduce a patient's rows to one per
code, or per code and day, which Spark does before it shuffles them.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bundlelake.sources.tables import checkpointed

BLOCK_BYTES = 64  # of SHA-256
# Ages above this one are rare enough to tell a person.
OLDEST = 90


def keyed_pseudonym(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, in hexadecimal digits.

    Without the secret nobody can try out which ids give a pseudonym, as they could with a bare hash."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in key)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def deidentified_conditions(patients: DataFrame, conditions: DataFrame, secret: str, as_of: dt.date) -> DataFrame:
    """Condition rows with coarse demographics and a pseudonym for the patient.

    Years stand in place of dates, and are left out for patients born ``OLDEST`` years before ``as_of`` or earlier,
    or on an unknown day.  The narrow patients side is saved first, so that Spark can split a patient with very many conditions."""
    birth = F.col("patient_birth_dt")
    told = birth > F.add_months(F.lit(as_of), -12 * OLDEST)
    facts = patients.select("patient_id", "patient_sex", "patient_core_race", "patient_state", F.when(told, F.year(birth)).alias("birth_year"))
    coded = conditions.where("patient_id is not null").select("patient_id", "condition_cd", "condition_desc", F.year("onset_dttm").alias("onset_year"))
    return coded.join(checkpointed(facts), "patient_id").select(
        keyed_pseudonym(F.col("patient_id"), secret).alias("person_key"), "patient_sex", "patient_core_race", "patient_state",
        "birth_year", "condition_cd", "condition_desc", F.when(F.col("birth_year").isNotNull(), F.col("onset_year")).alias("onset_year"),
    )


def month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def active_conditions_by_month(patients: DataFrame, conditions: DataFrame, until: dt.date) -> DataFrame:
    """Per month and code, how many patients have the condition and how many did not have it the month before.

    An episode lasts from its onset to its abatement or the patient's death, and otherwise goes on.  Each patient's episodes of a code are
    merged into spells of months without a gap.  A spell counts up at its start and down after its end, and the running
    sum of these gives every month's count, so no patient is ever copied for each month."""
    never = F.lit(dt.date(9999, 12, 31))
    known = conditions.where("patient_id is not null and condition_cd is not null and onset_dttm is not null")
    episodes = known.select("patient_id", "condition_cd", "onset_dttm", F.coalesce("abatement_dttm", never).alias("ended"))
    episodes = episodes.where(F.col("ended") >= F.col("onset_dttm")).groupBy("patient_id", "condition_cd", "onset_dttm").agg(F.max("ended").alias("ended"))
    lived = episodes.join(patients.select("patient_id", "patient_death_dt"), "patient_id")
    lived = lived.withColumn("ended", F.least("ended", "patient_death_dt")).where("ended >= onset_dttm")
    lived = lived.withColumn("ended", F.least("ended", F.lit(until))).where("ended >= onset_dttm")
    months = lived.groupBy("patient_id", "condition_cd", month_number("onset_dttm").alias("first")).agg(F.max(month_number("ended")).alias("last"))

    own = Window.partitionBy("patient_id", "condition_cd").orderBy("first")
    reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    spells = months.withColumn("starts", (reached.isNull() | (F.col("first") > reached + 1)).cast("int"))
    spells = spells.withColumn("spell", F.sum("starts").over(own)).groupBy("patient_id", "condition_cd", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    turns = F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("change"), F.lit(1).alias("new")),
        F.struct((F.col("last") + 1).alias("month"), F.lit(-1).alias("change"), F.lit(0).alias("new")),
    )
    changes = spells.select("condition_cd", F.inline(turns)).groupBy("condition_cd", "month").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))

    code = Window.partitionBy("condition_cd").orderBy("month")
    levels = changes.select("condition_cd", "month", "new", F.sum("change").over(code).alias("patient_count"), F.lead("month").over(code).alias("next"))
    # A level holds until the next change; only its first month has new patients.
    held = levels.where("patient_count > 0").withColumn("at", F.explode(F.sequence("month", F.col("next") - 1)))
    month = F.make_date((F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1))
    return held.select(month.alias("month"), "condition_cd", "patient_count", F.when(F.col("at") == F.col("month"), F.col("new")).otherwise(0).cast("bigint").alias("new_count"))


def co_occurring_conditions(conditions: DataFrame, least_percent: float = 1.0) -> DataFrame:
    """Pairs of codes that at least ``least_percent`` of all patients with a code have both, with their lift.

    A frequent pair has two frequent codes, so rare codes go first.  At most (codes per patient) x 100 /
    ``least_percent`` codes are frequent, and no patient has more pairs than these give.  Patients with the same frequent codes are
    counted once, with their number."""
    had = conditions.where("patient_id is not null and condition_cd is not null").select("patient_id", "condition_cd").distinct()
    had = checkpointed(had)
    n = had.select("patient_id").distinct().count()
    enough = lambda c: F.col(c) * 100 >= F.lit(least_percent * n)
    codes = checkpointed(had.groupBy("condition_cd").agg(F.count("*").alias("patients")).where(enough("patients")))
    sets = had.join(codes.select("condition_cd"), "condition_cd").groupBy("patient_id").agg(F.sort_array(F.collect_list("condition_cd")).alias("codes"))
    sets = sets.where(F.size("codes") > 1).groupBy("codes").agg(F.count("*").alias("patients"))
    firsts = sets.select("codes", "patients", F.posexplode("codes").alias("at", "code_a"))
    pairs = firsts.select("patients", "code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"))
    pairs = pairs.groupBy("code_a", "code_b").agg(F.sum("patients").alias("pair_patients")).where(enough("pair_patients"))
    for side in "ab":
        pairs = pairs.join(codes.select(F.col("condition_cd").alias(f"code_{side}"), F.col("patients").alias(f"patients_{side}")), f"code_{side}")
    lift = F.col("pair_patients") * F.lit(float(n)) / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return pairs.select("code_a", "code_b", "patients_a", "patients_b", "pair_patients", lift.alias("lift"))
