"""A synthetic seven-customer marketplace dataset whose expected results were calculated by hand."""

from martlet import Marketplace
from martlet.sources.schemas import SCHEMAS
from tests.messy import CANCELED, DELIVERED, PROMO, TRANSFER
from tests.support import make_arrow_table

SHIPPED = "Отправлено"

EXAMPLE_TABLES = {
    "users": [
        ("b1", "u1", "MSK"),
        ("b2", "u1", "MSK"),
        ("b3", "u1", "SPB"),
        ("b4", "u2", "MSK"),
        ("b5", "u3", "SPB"),
        ("b6", "u4", "NSK"),
        ("b7", "u5", "KZN"),
        ("b8", "u6", "MSK"),
        ("b9", "u7", "NSK"),
    ],
    "orders": [
        ("o01", "b1", DELIVERED, "2023-01-01 10:00:00"),
        ("o02", "b2", DELIVERED, "2023-02-10 12:00:00"),
        ("o03", "b1", CANCELED, "2023-03-15 09:00:00"),
        ("o04", "b3", DELIVERED, "2023-01-20 08:00:00"),
        ("o05", "b4", CANCELED, "2023-01-31 23:59:59"),
        ("o06", "b5", DELIVERED, "2022-12-31 23:00:00"),
        ("o07", "b5", DELIVERED, "2023-01-01 22:00:00"),
        ("o08", "b6", DELIVERED, "2023-12-31 23:59:59"),
        ("o09", "b9", DELIVERED, "2023-12-01 00:00:00"),
        ("o10", "b7", DELIVERED, "2023-05-05 12:00:00"),
        ("o11", "b7", SHIPPED, "2023-05-06 12:00:00"),
        ("o12", "b7", SHIPPED, "2023-05-07 12:00:00"),
        ("o13", "b99", DELIVERED, "2023-06-01 12:00:00"),
        ("o14", "b1", SHIPPED, "2022-06-01 12:00:00"),
    ],
    "items": [
        ("o01", "100.00", "10.00"),
        ("o01", "100.00", "10.00"),
        ("o02", "75.00", "5.00"),
        ("o03", "500.00", "50.00"),
        ("o04", "40.00", "0.00"),
        ("o04", "999.00", None),
        ("o05", "70.00", "7.00"),
        ("o06", "1.00", "0.00"),
        ("o07", "1.00", "0.01"),
        ("o09", "60.00", "6.00"),
        ("o10", "10.00", "1.00"),
    ],
    "reviews": [
        ("o01", 5),
        ("o01", 40),
        ("o02", 45),
        ("o04", 7),
        ("o05", None),
        ("o06", 50),
        ("o07", 2),
        ("o09", 4),
    ],
    "payments": [
        ("o01", 1, TRANSFER, 1),
        ("o01", 2, PROMO, 1),
        ("o02", 1, "card", 3),
        ("o03", 1, "card", 6),
        ("o04", 1, PROMO, 1),
        ("o04", 2, TRANSFER, 1),
        ("o05", 1, "card", None),
        ("o06", 1, "card", 2),
        ("o06", 2, "card", 2),
        ("o09", 1, TRANSFER, 1),
    ],
}


def frame(spark, role, rows, id_type="bigint"):
    """Create a DataFrame from ``rows`` with the schema of the source table ``role``."""
    return spark.createDataFrame(
        make_arrow_table(role, rows, id_type), SCHEMAS[role].ddl(id_type)
    )


def make_market(spark, id_type="bigint", **rows_by_role):
    """Create a Marketplace from the given rows. Omitted tables are empty."""
    frames = {
        role: frame(spark, role, rows, id_type) for role, rows in rows_by_role.items()
    }
    return Marketplace.from_frames(spark, id_type, **frames)


def make_example_market(spark, **overrides):
    """Create the example Marketplace with string ids, replacing any tables given in ``overrides``."""
    return make_market(spark, "string", **(EXAMPLE_TABLES | overrides))
