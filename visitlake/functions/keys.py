"""Patient join keys and pseudonymization tokens."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, md5, sha2, substring_index

# Placeholders for a null name or birth date in the patient key's hash input. Persisted keys depend
# on these exact values.
MISSING_NAME = "nan"
MISSING_BIRTH_DATE = "NaT"


def patient_key(name: Column, date_of_birth: Column) -> Column:
    """Hash 'name_YYYY-MM-DD HH:MM:SS' with MD5 to form a join key. This does not anonymize."""
    dob_string = substring_index(date_of_birth.cast("string"), ".", 1)
    return md5(
        concat(
            coalesce(name, lit(MISSING_NAME)),
            lit("_"),
            coalesce(dob_string, lit(MISSING_BIRTH_DATE)),
        )
    )


def patient_token(patient_id: Column, secret: Column) -> Column:
    """Hash 'secret:patient_id' with SHA-256, so linking a token to a patient requires the secret."""
    return sha2(concat(secret, lit(":"), patient_id), 256)
