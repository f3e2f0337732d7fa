"""Risk levels and two scores that need no model: rule-based propensity and composite risk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.settings import RiskThresholds

# Monthly charges threshold (exclusive) -> weight, highest threshold first.
SPEND_WEIGHTS = {100: 1.3, 70: 1.2, 50: 1.1}

# Churn reason keyword -> bonus added to the reason weight.
REASON_BONUSES = {
    "合同到期未续约": 0.15,
    "年付合同即将到期": 0.12,
    "月租费用过高": 0.10,
    "月租费用偏高": 0.10,
    "流失概率极高": 0.10,
    "需立即挽留": 0.10,
    "网络质量不稳定": 0.08,
    "光纤用户对网络质量要求高": 0.05,
    "缺少技术支持服务": 0.05,
    "无网络服务": 0.05,
    "增值业务少": 0.05,
    "在网时间较短": 0.05,
    "电子支票支付": 0.05,
    "账单拖欠": 0.05,
    "月付合同": 0.05,
    "邮寄支票支付": 0.03,
}

# Base score, clamp range and per-condition points for the rule-based propensity. Values are
# integer percentage points so that sums are exact at the risk thresholds.
PROPENSITY_BASE_SCORE = 5
PROPENSITY_RANGE = (2, 95)
PROPENSITY_POINTS = {
    "contract = 'Month-to-month'": 25,
    "internet_service = 'Fiber optic'": 10,
    "online_security = 'No'": 8,
    "tech_support = 'No'": 8,
    "monthly_charges > 75": 5,
    "tenure > 36": -15,
}


def risk_level(
    score_col: str = "churn_proba", limits: RiskThresholds = RiskThresholds()
) -> Column:
    """Classify the unrounded score in `score_col` as HIGH, MEDIUM or LOW."""
    score = F.col(score_col)
    return (
        F.when(score >= limits.high, "HIGH")
        .when(score >= limits.medium, "MEDIUM")
        .otherwise("LOW")
    )


def parse_risk_level(label: Column) -> Column:
    """Parse the risk level from an exported label, which may have been edited manually."""
    return (
        F.when(label.contains("高") | (label == "HIGH"), "HIGH")
        .when(label.contains("中") | (label == "MEDIUM"), "MEDIUM")
        .otherwise("LOW")
    )


def spend_weight(monthly_charges: Column) -> Column:
    """Return the risk multiplier for the customer's monthly spend tier."""
    tier_weights = (
        F.when(monthly_charges > threshold, weight)
        for threshold, weight in SPEND_WEIGHTS.items()
    )
    return F.coalesce(*tier_weights, F.lit(1.0))


def reason_weight(reason: Column) -> Column:
    """Return 1 plus the bonus for each keyword found in the reason."""
    bonuses = (
        F.when(reason.contains(keyword), bonus).otherwise(0.0)
        for keyword, bonus in REASON_BONUSES.items()
    )
    return sum(bonuses, F.lit(1.0))


def propensity() -> Column:
    """Compute a rule-based churn score from contract, services, charges and tenure only."""
    terms = (
        F.expr(f"if({condition}, {points}, 0)")
        for condition, points in PROPENSITY_POINTS.items()
    )
    min_score, max_score = map(F.lit, PROPENSITY_RANGE)
    return (
        F.least(
            F.greatest(sum(terms, F.lit(PROPENSITY_BASE_SCORE)), min_score), max_score
        )
        / 100.0
    )
