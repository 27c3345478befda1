"""Pseudonyms and blanked profiles. The secrets and partners are made up for the tests."""

import hmac

import pytest
from pyspark.sql import functions as F
from lastro.reports import release
from tests.support.comparing import values
from tests.support.deliveries import make_df

PARTNERS_SCHEMA = (
    "partner_token string, setor_atuacao string, estado string, cidade string"
)


@pytest.mark.parametrize("secret", ["made-up", "é" * 32, "x" * 65])
def test_pseudonyms_match_standard_hmac_sha256(spark, secret):
    df = make_df(spark, "text string", [("",), ("parceiro:7",), ("ação 😀" * 40,)])
    tokens_df = df.withColumn(
        "token", release.hmac_sha256(spark, secret, F.col("text"))
    )
    for text, token in values(tokens_df, "text", "token"):
        assert token == hmac.digest(secret.encode(), text.encode(), "sha256").hex()


def test_query_plan_does_not_leak_secret(spark):
    secret = "made-up secret"
    tokens_df = spark.range(3).select(
        release.hmac_sha256(spark, secret, F.expr("string(id)"))
    )
    assert len(set(tokens_df.collect())) == 3
    plan_text = (
        f"{tokens_df._jdf.queryExecution().toString()} {tokens_df.columns}".lower()
    )
    key_variants = (
        bytes(byte ^ pad for byte in secret.encode()) for pad in (0, 0x36, 0x5C)
    )
    assert not [
        key
        for key in key_variants
        if key.hex() in plan_text or key.decode().lower() in plan_text
    ]


def test_each_suppression_level_counts_only_partners_that_failed_previous_level(spark):
    cases = [
        *[(("Varejo", "SP", "Santos"), ("Varejo", "SP", "Santos", 0))] * 2,
        *[((None, None, "Itu"), (None, None, "Itu", 0))] * 2,
        (("Varejo", "RJ", "Macaé"), ("Varejo", "RJ", None, 1)),
        (("Varejo", "RJ", "macaé"), ("Varejo", "RJ", None, 1)),
        (("Varejo", "SP", "Bauru"), ("Varejo", None, None, 2)),
        (("Varejo", "BA", None), ("Varejo", None, None, 2)),
        (("Saúde", "SP", "Santos"), (None, None, None, 3)),
    ]
    profiles, expected = zip(*cases)
    partners_df = make_df(
        spark,
        PARTNERS_SCHEMA,
        [(str(n), *profile) for n, profile in enumerate(profiles)],
    )
    suppressed_df = release.suppress_rare_profiles(partners_df, least=2)
    assert (
        tuple(row[1:] for row in values(suppressed_df, *suppressed_df.columns))
        == expected
    )
    release.check_group_sizes(suppressed_df, least=2)
    with pytest.raises(release.DisclosureError, match="5 profiles"):
        release.check_group_sizes(partners_df.union(partners_df), least=2)
