"""Decryption and masking of private notes, which require a matching secret to read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.labels import first_matching_label
from campusworks.functions.secrets import decrypt_note, secret_matches
from campusworks.operators.joins import lookup_join
from campusworks.sources.tables import read_service_calls, read_table

# Placeholder for teacher notes that the caller is not authorized to read.
MASKED_NOTE = "*****"


def unlock_student_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each unlock call's secret against the student's digest and decrypt the note if it matches.

    A missing or corrupt note yields null instead of an error, so one bad record does not fail the job.
    """
    calls = read_service_calls(spark, data_dir, "unlock").select(
        "call_id", "student_id", "secret_text"
    )
    students = read_table(spark, data_dir, "students").select(
        "student_id", "secret_md5", "note_cipher"
    )
    secret = F.col("secret_text")
    rejection_rules = {
        "missing_input": F.col("student_id").isNull()
        | secret.isNull()
        | (secret == ""),
        "unknown_student": ~F.col("known"),
        "wrong_secret": ~secret_matches(secret, F.col("secret_md5")),
    }
    with_verdicts = lookup_join(calls, students, "student_id", "known").withColumn(
        "verdict", first_matching_label(rejection_rules, "ok")
    )
    note = F.when(F.col("verdict") == "ok", decrypt_note(F.col("note_cipher"), secret))
    return with_verdicts.select("call_id", "student_id", "verdict", note.alias("note"))


def mask_teacher_notes(spark: SparkSession, data_dir: str, *, secret: str) -> DataFrame:
    """List all teachers, masking each note unless ``secret`` matches the teacher's digest.

    Null notes are masked too, to avoid revealing whether a note exists.
    """
    is_authorized = secret_matches(F.lit(secret), F.col("secret_md5"))
    note = F.when(is_authorized, F.col("note")).otherwise(MASKED_NOTE)
    return read_table(spark, data_dir, "teachers").select(
        "teacher_id", "teacher_name", note.alias("note")
    )
