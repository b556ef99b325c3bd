"""Claim-risk training, scoring and drift monitoring for motor policies, on Spark."""
