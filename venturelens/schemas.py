"""Declared schemas of the landed tables.

Reading with a declared schema keeps the jobs independent of inference and
lets Parquet prune every column a job does not name.
"""

from __future__ import annotations

from pyspark.sql import types as T

FOUNDING_LINK = T.StructType([T.StructField("personID", T.StringType())])

SEARCH_HITS = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("founded", T.TimestampType()),
    T.StructField("companyFoundingLinks", T.ArrayType(FOUNDING_LINK)),
    T.StructField("shard_seq", T.LongType()),
    T.StructField("pos", T.LongType()),
])

# The 31 source fields of a company profile, after the landing keys.
PROFILE_FIELDS = [
    ("name", T.StringType()), ("legalName", T.StringType()),
    ("country", T.StringType()), ("region", T.StringType()),
    ("locality", T.StringType()), ("description", T.StringType()),
    ("tagline", T.StringType()), ("financingStatus", T.StringType()),
    ("ownershipStatus", T.StringType()), ("status", T.StringType()),
    ("latestDealType", T.StringType()),
    ("founded", T.TimestampType()), ("latestDealDate", T.TimestampType()),
    ("headcount", T.LongType()), ("investorCount", T.LongType()),
    ("leadInvestorCount", T.LongType()), ("fundingRoundCount", T.LongType()),
    ("latestDealAmount", T.DoubleType()), ("totalFunding", T.DoubleType()),
    ("lastRoundValuation", T.DoubleType()),
    ("isAcquired", T.BooleanType()), ("isGovernment", T.BooleanType()),
    ("isNonProfit", T.BooleanType()), ("isExited", T.BooleanType()),
    ("isShutDown", T.BooleanType()),
    ("industryList", T.ArrayType(T.StringType())),
    ("alternateNames", T.ArrayType(T.StringType())),
    ("targetMarketList", T.ArrayType(T.StringType())),
    ("customerTypes", T.ArrayType(T.StringType())),
    ("URLs", T.StringType()),
]

COMPANY_PROFILES = T.StructType(
    [T.StructField("company_id", T.StringType()),
     T.StructField("shard_seq", T.LongType()),
     T.StructField("pos", T.LongType())]
    + [T.StructField(n, t) for n, t in PROFILE_FIELDS])

FUNDING_ROUNDS = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("round_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("announced", T.TimestampType()),
    T.StructField("stage", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("lead_investor", T.StringType()),
    T.StructField("investors", T.ArrayType(T.StringType())),
    T.StructField("fetched_at", T.TimestampType()),
])

FOUNDER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("title", T.StringType()),
])

FOUNDER_LISTS = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("shard_seq", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("founders", T.ArrayType(FOUNDER)),
])

EXPERIENCE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("companyName", T.StringType()),
    T.StructField("startDate", T.TimestampType()),
    T.StructField("endDate", T.TimestampType()),
])

EDUCATION = T.StructType([
    T.StructField("schoolName", T.StringType()),
    T.StructField("degree", T.StringType()),
    T.StructField("fieldOfStudy", T.StringType()),
])

LOCATION = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
])

PERSON_PROFILES = T.StructType([
    T.StructField("person_id", T.StringType()),
    T.StructField("shard_seq", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("fullName", T.StringType()),
    T.StructField("headline", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("skills", T.ArrayType(T.StringType())),
    T.StructField("experienceList", T.ArrayType(EXPERIENCE)),
    T.StructField("educationList", T.ArrayType(EDUCATION)),
    T.StructField("degreeList", T.ArrayType(T.StringType())),
    T.StructField("locationDetails", LOCATION),
])

PERSON_SECTIONS = ["fullName", "headline", "gender", "skills", "experienceList",
                   "educationList", "degreeList", "locationDetails"]

API_CALLS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("stage", T.StringType()),
    T.StructField("lane", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("is_final", T.BooleanType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("latency_s", T.DoubleType()),
    T.StructField("n_records", T.IntegerType()),
    T.StructField("message", T.StringType()),
])

STATE_ECONOMY = T.StructType([
    T.StructField("state_code", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gdp_growth", T.DoubleType()),
    T.StructField("consumer_confidence", T.DoubleType()),
    T.StructField("treasury_rate", T.DoubleType()),
    T.StructField("vc_funding_total", T.DoubleType()),
    T.StructField("released_at", T.TimestampType()),
])

LANDED = {
    "search_hits": SEARCH_HITS,
    "company_profiles": COMPANY_PROFILES,
    "funding_rounds": FUNDING_ROUNDS,
    "founder_lists": FOUNDER_LISTS,
    "person_profiles": PERSON_PROFILES,
    "api_calls": API_CALLS,
    "state_economy": STATE_ECONOMY,
}
