"""Patient ids that belong to one person despite misspellings, a move or a new surname.

Two patients match when their first names agree and so do three of four: last name, birth date, mother's
maiden name, and home (first address line and postal code).  Texts agree when equal, or, from four characters on, when one
character makes the difference.  Matches chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.operators.groups import connected
from bundlelake.sources.tables import checkpointed

FACTS = {
    "first": "patient_first_nm", "last": "patient_last_nm", "maiden": "patient_mothers_maiden_name",
    "line": "patient_addr_line1", "postal": "patient_postal_cd", "birth": "patient_birth_dt",
}
SHORT = 4  # shorter texts agree only when equal
PIECE = 500  # records with a common key that are compared with one another in one go


def agree(a: str, b: str) -> Column:
    """Whether two texts are equal or one character apart; false for NULL."""
    long = (F.length(a) >= SHORT) & (F.length(b) >= SHORT)
    return F.coalesce((F.col(a) == F.col(b)) | long & (F.levenshtein(a, b, 1) >= 0), F.lit(False))


def matches(a: str, b: str) -> Column:
    """Whether the facts in the columns with prefix ``a`` and ``b`` are those of one person."""
    same = lambda fact: agree(f"{a}{fact}", f"{b}{fact}")
    birth = F.coalesce(F.col(f"{a}birth") == F.col(f"{b}birth"), F.lit(False))
    agreeing = [same("last"), same("maiden"), same("line") & same("postal"), birth]
    return same("first") & (sum((x.cast("int") for x in agreeing), F.lit(0)) >= 3)


def spellings(text: str) -> Column:
    """The text and what deleting one character leaves: texts one character apart share one of these."""
    cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) >= SHORT, cut).otherwise(F.array(text))))


def record_links(records: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids of different records that match.

    A matching pair has either the birth date and (a spelling of) the first name in common, or else the first address line.  Pairs
    are looked for under these keys only.  A key that many records share is cut into pieces, so
    that no task compares all of them."""
    none = F.array().cast("array<string>")
    by_birth = F.transform(F.when(F.col("birth").isNotNull(), spellings("first")).otherwise(none), lambda s: F.xxhash64(F.lit("birth"), "birth", s))
    by_home = F.transform(F.when(F.col("line").isNotNull(), spellings("line")).otherwise(none), lambda s: F.xxhash64(F.lit("home"), s))
    keyed = checkpointed(records.select("*", F.explode(F.array_distinct(F.concat(by_birth, by_home))).alias("key")))
    shared = keyed.groupBy("key").agg(F.count("*").alias("records")).where("records > 1")
    keyed = keyed.join(shared.select("key", F.ceil(F.col("records") / PIECE).cast("int").alias("pieces")), "key")
    side = lambda rows, prefix: rows.select("key", "piece", *[F.col(c).alias(f"{prefix}{c}") for c in ("id", *FACTS)])
    left = side(keyed.withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")), "a_")
    right = side(keyed.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))), "b_")
    pairs = left.join(right, ["key", "piece"]).where((F.col("a_id") < F.col("b_id")) & matches("a_", "b_"))
    return pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct()


def linked_patients(patients: DataFrame) -> DataFrame:
    """(patient_id, person_id, registrations): the least id of each patient's person, and how many ids that person has.

    Patients with the same facts are compared once, under their least id."""
    fact = lambda c: F.col(c) if c == FACTS["birth"] else F.nullif(F.trim(c), F.lit(""))
    rows = patients.where("patient_id is not null").select("patient_id", *[fact(c).alias(name) for name, c in FACTS.items()])
    rows = checkpointed(rows.withColumn("facts", F.sha2(F.to_json(F.struct(*FACTS)), 256)))
    # Who has too few facts to match an equal record matches no other.
    known = rows.where(matches("", "")).groupBy("facts", *FACTS).agg(F.min("patient_id").alias("id"), F.count("*").alias("ids"))
    known = checkpointed(known)
    groups = connected(record_links(known.drop("facts", "ids")))
    people = known.join(groups, "id", "left").select("facts", "ids", F.coalesce("least", "id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.sum("ids").alias("registrations"))
    found = rows.select("patient_id", "facts").join(people.join(sizes, "person_id").drop("ids"), "facts", "left")
    return found.select("patient_id", F.coalesce("person_id", "patient_id").alias("person_id"), F.coalesce("registrations", F.lit(1)).cast("bigint").alias("registrations"))
