"""Display text for risk levels and features in reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import collection_literal
from holdfast.settings import RISK_LEVELS
from holdfast.sources.tables import collect_small_table


@dataclass(frozen=True)
class Policies:
    """The label and ordered retention strategies for each risk level.

    The lookup methods return column expressions keyed on each row's `risk_level`.
    """

    labels: dict[str, str]
    strategy_lists: dict[str, list[str]]

    @classmethod
    def from_table(cls, policies_df: DataFrame) -> Policies:
        """Load the policies from a DataFrame of (risk_level, risk_label, strategies) rows."""
        rows = collect_small_table(policies_df, len(RISK_LEVELS), "risk policies")
        return cls(
            {row.risk_level: row.risk_label for row in rows},
            {row.risk_level: row.strategies for row in rows},
        )

    def label(self) -> Column:
        return collection_literal(self.labels, "map<string,string>")[
            F.col("risk_level")
        ]

    def strategies(self, limit: int | None = None) -> Column:
        strategies_by_level = {
            level: strategies[:limit]
            for level, strategies in self.strategy_lists.items()
        }
        return collection_literal(strategies_by_level, "map<string,array<string>>")[
            F.col("risk_level")
        ]

    def strategy(self) -> Column:
        """Return the first two strategies, separated by a newline."""
        return F.array_join(self.strategies(2), "\n")


# Default labels and strategies, used when no policy table is provided.
DEFAULT_POLICIES = Policies(
    labels={"HIGH": "[高风险]", "MEDIUM": "[中风险]", "LOW": "[低风险]"},
    strategy_lists={
        "HIGH": [
            "一个工作日内致电，问清想离网的具体缘由",
            "核对近三期账单，把用不上的项目退订或降档",
            "查看未结的故障与投诉工单，约定办结日期",
            "按剩余客户价值申请续约减免，并书面确认",
            "两周后再次评分，仍为高风险的转交主管",
        ],
        "MEDIUM": [
            "在下期账单中附上更省钱的资费对比",
            "合约到期前六十天提醒，并给出续约报价",
            "引导开通自动扣费，避免欠费停机",
            "对最近报过障的线路做一次远程体检",
        ],
        "LOW": [
            "不额外打扰，随每月评分继续观察",
            "入网周年时致谢，顺便核对联系方式",
            "用量持续超出套餐时再建议调整",
        ],
    },
)

# Default feature display names, used for models that don't define their own.
DISPLAY_NAMES = {
    "gender": "机主性别",
    "senior_citizen": "长者客户",
    "partner": "配偶情况",
    "dependents": "受抚养人",
    "tenure": "入网月数",
    "phone_service": "语音业务",
    "multiple_lines": "副号线路",
    "internet_service": "宽带接入方式",
    "online_security": "上网防护包",
    "online_backup": "云端备份包",
    "device_protection": "终端保修包",
    "tech_support": "专人排障包",
    "streaming_tv": "电视直播包",
    "streaming_movies": "影片点播包",
    "contract": "合约期限",
    "paperless_billing": "免纸质账单",
    "payment_method": "缴费渠道",
    "monthly_charges": "每月资费",
    "total_charges": "入网以来总资费",
}
