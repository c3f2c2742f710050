"""Small planning test cases with a pure-Python reference cost function derived directly from the rules."""

import itertools
import random
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from karvan.operators.calendar import JalaliMonth
from karvan.plans.grid import Snapshots, get_pair_rows, build_planning_grid
from karvan.plans.settings import SOFT_RULES, Settings


@dataclass
class Pair:
    inventory: int = 0
    average: float = 0
    sold: int = 0
    usual_delivery: float = 0
    served: bool = True


@dataclass
class Product:
    supply: int
    target: int
    pairs: list[Pair] = field(default_factory=list)

    def cost(self, shipments, settings: Settings = Settings()) -> float:
        remaining_target = max(0, self.target - sum(pair.sold for pair in self.pairs))
        total_stock = sum(shipments) + sum(pair.inventory for pair in self.pairs)
        slacks = dict.fromkeys(SOFT_RULES, 0)
        slacks["shipment"] = sum(shipments)
        slacks["target_units"] = max(
            0, settings.target_coverage_ratio * remaining_target - total_stock
        )
        for pair, shipped in zip(self.pairs, shipments, strict=True):
            demand = max(0, pair.average - pair.sold)
            lower_bound = (
                settings.delivery_lower_bound * pair.usual_delivery
                if demand or remaining_target
                else 0
            )
            upper_bound = settings.delivery_upper_bound * pair.usual_delivery
            slacks["demand_coverage"] += max(
                0, settings.coverage_ratio * demand - pair.inventory - shipped
            )
            slacks["delivery_smoothing"] += max(0, lower_bound - shipped) + max(
                0, shipped - upper_bound
            )
        weights = {rule: getattr(settings, name) for rule, name in SOFT_RULES.items()}
        return sum(
            weights[rule] * slack
            for rule, slack in slacks.items()
            if rule not in settings.rules_off
        )

    def allows(
        self, shipments, settings: Settings = Settings(), tolerance: float = 1e-9
    ) -> bool:
        within_supply = sum(shipments) <= max(self.supply, 0) + tolerance
        only_served = all(
            pair.served or not shipped for pair, shipped in zip(self.pairs, shipments)
        )
        return (
            min(shipments, default=0) >= 0
            and (within_supply or "factory_supply" in settings.rules_off)
            and (only_served or "delivery_history" in settings.rules_off)
        )

    def brute_force(self, settings: Settings, most: int) -> tuple[float, int]:
        """Return the minimum cost over feasible integer plans and the smallest total quantity that achieves it."""
        plans = itertools.product(range(most + 1), repeat=len(self.pairs))
        return min(
            (round(self.cost(plan, settings), 9), sum(plan))
            for plan in plans
            if self.allows(plan, settings)
        )


def random_products(
    count: int, pairs: int, unit: int = 1, seed: int = 7
) -> list[Product]:
    """Generate products with scarce, ample and negative supply, negative stock, returns and unserved distributors."""
    rng = random.Random(seed)

    def random_qty(low: int, high: int) -> int:
        return rng.randint(low * unit, high * unit)

    def random_pair() -> Pair:
        return Pair(
            random_qty(-1, 3),
            random_qty(0, 3),
            random_qty(-1, 1),
            random_qty(-1, 3),
            rng.random() < 0.75,
        )

    return [
        Product(
            random_qty(-1, 9), random_qty(-1, 5), [random_pair() for _ in range(pairs)]
        )
        for _ in range(count)
    ]


def build_grid(frame, products: list[Product]):
    """Build the planning grid, using zero-based IDs for products and for each product's distributors."""
    pairs = frame(
        """product_id bigint, distributor_id bigint, on_hand_qty bigint, sales_ma_3 decimal(18,4),
        sales_mtd bigint, delivered_qty_ma_6 decimal(18,4), has_delivery_last_6m boolean""",
        [
            (
                product_id,
                distributor_id,
                pair.inventory,
                Decimal(pair.average),
                pair.sold,
                Decimal(pair.usual_delivery),
                pair.served,
            )
            for product_id, product in enumerate(products)
            for distributor_id, pair in enumerate(product.pairs)
        ],
    ).selectExpr("*", "sales_ma_3 as sales_ma_6")
    totals = frame(
        "product_id bigint, on_hand_qty bigint, target_quantity bigint",
        [
            (product_id, product.supply, product.target)
            for product_id, product in enumerate(products)
        ],
    )
    month = JalaliMonth(1404, 3, date(2025, 5, 22))
    return build_planning_grid(
        Snapshots(
            month,
            factory_stock=totals,
            distributor_stock=pairs,
            sales=pairs,
            targets=totals,
            deliveries=pairs,
        )
    )


def collect_shipments(
    plan, column: str = "quantity"
) -> dict[tuple[str, int], list[float]]:
    """Collect shipment quantities for each (scenario, product_id), ordered by distributor."""
    rows = sorted(
        get_pair_rows(plan)
        .select("scenario", "product_id", "distributor_id", column)
        .collect()
    )
    return {
        key: [row[3] for row in group]
        for key, group in itertools.groupby(rows, lambda row: row[:2])
    }
