"""Rule-based churn reasons generated from customer attributes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numbers import format_fixed_point, format_plain_decimal
from holdfast.functions.text import is_not_blank, concat_text, masked_phone

# SQL condition -> reason template for the warning report, in order of precedence.
WARNING_REASON_RULES = {
    "monthly_charges > 80": "月租费用偏高(¥{charges}/月)",
    "monthly_charges > 60 AND monthly_charges <= 80": "月租费用中等偏高(¥{charges}/月)",
    "tenure < 12": "在网时间较短({months}个月)，客户黏性不足",
    "tenure >= 12 AND tenure < 24": "在网时间({months}个月)，仍处于流失高风险期",
    "contract = 'Month-to-month'": "月付合同，转换成本低，易流失",
    "contract = 'One year'": "年付合同即将到期，需重点关注",
    "internet_service = 'Fiber optic'": "光纤用户对网络质量要求高",
    "internet_service = 'No'": "无网络服务，增值业务少",
    "payment_method = 'Electronic check'": "电子支票支付，账单拖欠风险较高",
    "payment_method = 'Mailed check'": "邮寄支票支付，便捷性差",
    "churn_proba > 0.7D": "流失概率极高，需立即挽留",
}
DEFAULT_WARNING_REASON = "综合风险因素，需进一步分析"

# SQL condition -> tag for a churned customer, in order of precedence.
CHURN_TAG_RULES = {
    "contract = 'Month-to-month'": "合同到期未续约",
    "monthly_charges > 80": "月租费用过高",
    "internet_service = 'Fiber optic'": "网络质量不稳定",
    "tech_support = 'No'": "缺少技术支持服务",
    "online_security = 'No' AND internet_service IS DISTINCT FROM 'No'": "缺少网络安全服务",
    "device_protection = 'No' AND internet_service IS DISTINCT FROM 'No'": "缺少设备保护服务",
}
DEFAULT_CHURN_TAG = "其他原因"


def render_matching_rules(rules: dict[str, str]) -> Column:
    """Return an array with the rendered template of each matching rule.

    Templates can use the placeholders {charges}, {months} (tenure) and {phone} (masked).
    """
    placeholders = {
        "{charges}": format_fixed_point("monthly_charges", 0),
        "{months}": format_plain_decimal("tenure"),
        "{phone}": masked_phone(F.col("phone")),
    }

    def render(template: str) -> Column:
        return concat_text(
            *(placeholders.get(part, part) for part in re.split(r"(\{\w+\})", template))
        )

    messages = (
        F.when(F.expr(condition), render(template)).otherwise("")
        for condition, template in rules.items()
    )
    return F.array_remove(F.array(*messages), "")


def build_warning_reason() -> Column:
    """Return the reason recorded by staff, falling back to at most four rule-based reasons.

    `churn_proba` must already be rounded to the report's precision.
    """
    rule_reasons = _concat_first_matches(
        WARNING_REASON_RULES, 4, "；", DEFAULT_WARNING_REASON
    )
    return F.when(is_not_blank("churn_reason"), F.col("churn_reason")).otherwise(
        rule_reasons
    )


def build_churn_tags() -> Column:
    """Return up to three likely reasons for churned customers, and an empty string for all others."""
    return F.when(
        F.col("churn") == "Yes",
        _concat_first_matches(CHURN_TAG_RULES, 3, "、", DEFAULT_CHURN_TAG),
    ).otherwise("")


def _concat_first_matches(
    rules: dict[str, str], max_matches: int, separator: str, default: str
) -> Column:
    no_match_condition = f"({' OR '.join(rules)}) IS NOT TRUE"
    return F.array_join(
        F.slice(
            render_matching_rules(rules | {no_match_condition: default}), 1, max_matches
        ),
        separator,
    )
