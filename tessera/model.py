"""Declarative model of the three service databases and of the Data Vault built from them.

Everything the loaders, checks and reports need to know about tables lives here as data:
column types, business keys, owning systems, change-stream topics, and the hubs, links
and satellites derived from them.  Loaders are generic and read this model.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# Owning systems and the source-database names that identify them in change envelopes.
USER_SERVICE = "user_service"
ORDER_SERVICE = "order_service"
LOGISTICS_SERVICE = "logistics_service"
SOURCE_DB_TO_SYSTEM = {
    "user_service_db": USER_SERVICE,
    "order_service_db": ORDER_SERVICE,
    "logistics_service_db": LOGISTICS_SERVICE,
}
# Display names of the three systems in the source-system hub.
SOURCE_SYSTEM_NAMES = {
    USER_SERVICE: "User Service Database",
    ORDER_SERVICE: "Order Service Database",
    LOGISTICS_SERVICE: "Logistics Service Database",
}
# Change-stream topic prefix of each system's capture connector.
TOPIC_PREFIX = {
    USER_SERVICE: "postgres-master",
    ORDER_SERVICE: "postgres-master-order",
    LOGISTICS_SERVICE: "postgres-master-logistics",
}
TOPIC_SCHEMA = "public"


@dataclass(frozen=True)
class SourceTable:
    """A service table: its columns in order, owner and business key.

    ``business_key`` is the table's own external id, code or SKU, or for history,
    movement and item tables the external id of the parent entity.  ``snapshot_file``
    is the file stem of the snapshot extract (None when the table is only captured).
    ``decimals`` is how its change messages write decimals: ``base64`` or ``number``, as the
    capture connector is set.
    """

    name: str
    system: str
    ddl: str
    business_key: str
    optional: tuple[str, ...] = ()
    snapshot_file: str | None = None
    decimals: str = "base64"

    @property
    def schema(self) -> T.StructType:
        return struct_of(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def row_id(self) -> str:
        return self.columns[0]

    @property
    def topic(self) -> str:
        return f"{TOPIC_PREFIX[self.system]}.{TOPIC_SCHEMA}.{self.name}"

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional and c != "effective_to"]

    def dtype(self, column: str) -> T.DataType:
        return self.schema[column].dataType


_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
}


def struct_of(ddl: str) -> T.StructType:
    """Schema from a flat ``name type, name type`` list (decimals as ``decimal(p,s)``)."""
    fields = []
    for item in ddl.split(", "):
        name, type_name = item.split(" ")
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", type_name)
        dtype = T.DecimalType(int(m[1]), int(m[2])) if m else _SIMPLE_TYPES[type_name]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


_TS = "timestamp_ntz"
_AUDIT = f"created_at {_TS}, updated_at {_TS}, created_by string, updated_by string"
_VALIDITY = f"effective_from {_TS}, effective_to {_TS}, is_current boolean"

TABLES: dict[str, SourceTable] = {
    t.name: t
    for t in [
        SourceTable(
            "users", USER_SERVICE,
            "user_id bigint, user_external_id string, email string, first_name string, "
            f"last_name string, phone string, date_of_birth date, registration_date {_TS}, "
            f"status string, {_VALIDITY}, {_AUDIT}",
            "user_external_id", ("phone", "date_of_birth"), "users"),
        SourceTable(
            "user_addresses", USER_SERVICE,
            "address_id bigint, address_external_id string, user_external_id string, "
            "address_type string, country string, region string, city string, "
            "street_address string, postal_code string, apartment string, is_default boolean, "
            f"{_VALIDITY}, {_AUDIT}",
            "address_external_id", ("region", "postal_code", "apartment"), "user_addresses"),
        SourceTable(
            "user_status_history", USER_SERVICE,
            "history_id bigint, user_external_id string, old_status string, new_status string, "
            f"change_reason string, changed_at {_TS}, changed_by string, session_id string, "
            "ip_address string, user_agent string",
            "user_external_id",
            ("old_status", "change_reason", "session_id", "ip_address", "user_agent"), None),
        SourceTable(
            "orders", ORDER_SERVICE,
            "order_id bigint, order_external_id string, user_external_id string, "
            f"order_number string, order_date {_TS}, status string, subtotal decimal(15,2), "
            "tax_amount decimal(15,2), shipping_cost decimal(15,2), discount_amount decimal(15,2), "
            "total_amount decimal(15,2), currency string, delivery_address_external_id string, "
            "delivery_type string, expected_delivery_date date, actual_delivery_date date, "
            f"payment_method string, payment_status string, {_VALIDITY}, {_AUDIT}",
            "order_external_id", ("expected_delivery_date", "actual_delivery_date"), "shop_orders"),
        SourceTable(
            "products", ORDER_SERVICE,
            "product_id bigint, product_sku string, product_name string, category string, "
            "brand string, price decimal(15,2), currency string, weight_grams int, "
            "dimensions_length_cm decimal(8,2), dimensions_width_cm decimal(8,2), "
            f"dimensions_height_cm decimal(8,2), is_active boolean, {_VALIDITY}, {_AUDIT}",
            "product_sku",
            ("weight_grams", "dimensions_length_cm", "dimensions_width_cm", "dimensions_height_cm"),
            "products"),
        SourceTable(
            "order_items", ORDER_SERVICE,
            "order_item_id bigint, order_external_id string, product_sku string, quantity int, "
            "unit_price decimal(15,2), total_price decimal(15,2), product_name_snapshot string, "
            f"product_category_snapshot string, product_brand_snapshot string, {_AUDIT}",
            "order_external_id", (), "order_items"),
        SourceTable(
            "order_status_history", ORDER_SERVICE,
            "history_id bigint, order_external_id string, old_status string, new_status string, "
            f"change_reason string, changed_at {_TS}, changed_by string, session_id string, "
            "ip_address string, notes string",
            "order_external_id",
            ("old_status", "change_reason", "session_id", "ip_address", "notes"),
            "order_status_history"),
        SourceTable(
            "shipments", LOGISTICS_SERVICE,
            "shipment_id bigint, shipment_external_id string, order_external_id string, "
            "tracking_number string, status string, weight_grams int, volume_cubic_cm int, "
            "package_count int, origin_warehouse_code string, destination_type string, "
            "destination_pickup_point_code string, destination_address_external_id string, "
            f"created_date {_TS}, dispatched_date {_TS}, estimated_delivery_date {_TS}, "
            f"actual_delivery_date {_TS}, delivery_notes string, recipient_name string, "
            f"delivery_signature string, {_VALIDITY}, {_AUDIT}",
            "shipment_external_id",
            ("weight_grams", "volume_cubic_cm", "destination_pickup_point_code",
             "destination_address_external_id", "dispatched_date", "estimated_delivery_date",
             "actual_delivery_date", "delivery_notes", "delivery_signature"),
            "shipments"),
        SourceTable(
            "warehouses", LOGISTICS_SERVICE,
            "warehouse_id bigint, warehouse_code string, warehouse_name string, "
            "warehouse_type string, country string, region string, city string, "
            "street_address string, postal_code string, is_active boolean, "
            "max_capacity_cubic_meters decimal(10,2), operating_hours string, "
            f"contact_phone string, manager_name string, {_VALIDITY}, {_AUDIT}",
            "warehouse_code",
            ("region", "postal_code", "max_capacity_cubic_meters", "operating_hours",
             "contact_phone", "manager_name"),
            "warehouses"),
        SourceTable(
            "pickup_points", LOGISTICS_SERVICE,
            "pickup_point_id bigint, pickup_point_code string, pickup_point_name string, "
            "pickup_point_type string, country string, region string, city string, "
            "street_address string, postal_code string, is_active boolean, "
            "max_capacity_packages int, operating_hours string, contact_phone string, "
            f"partner_name string, {_VALIDITY}, {_AUDIT}",
            "pickup_point_code",
            ("region", "postal_code", "max_capacity_packages", "operating_hours",
             "contact_phone", "partner_name"),
            "pickup_points"),
        SourceTable(
            "shipment_movements", LOGISTICS_SERVICE,
            "movement_id bigint, shipment_external_id string, movement_type string, "
            f"location_type string, location_code string, movement_datetime {_TS}, "
            "operator_name string, notes string, latitude decimal(10,8), "
            f"longitude decimal(11,8), created_at {_TS}, created_by string",
            "shipment_external_id", ("operator_name", "notes", "latitude", "longitude"),
            "shipment_movements"),
        SourceTable(
            "shipment_status_history", LOGISTICS_SERVICE,
            "history_id bigint, shipment_external_id string, old_status string, "
            f"new_status string, change_reason string, changed_at {_TS}, changed_by string, "
            "location_type string, location_code string, notes string, customer_notified boolean",
            "shipment_external_id",
            ("old_status", "change_reason", "location_type", "location_code", "notes"),
            "shipment_status_history"),
    ]
}

# What the services put into omitted columns, the same in all tables that have the column.
# ``NOW`` is the time of the insert.
NOW = "now"
DEFAULTS = {
    "is_current": "true", "is_active": "true", "is_default": "false", "customer_notified": "false",
    "discount_amount": "0", "package_count": "1", "currency": "'USD'",
    "created_at": NOW, "updated_at": NOW, "changed_at": NOW,
}

SNAPSHOT_TABLES = [t for t in TABLES.values() if t.snapshot_file]


# ---------------------------------------------------------------------------------------
# Vault
# ---------------------------------------------------------------------------------------


@dataclass(frozen=True)
class Hub:
    """One immutable row per business key, hashed with the owning system."""

    name: str
    business_key: str
    system: str
    sources: tuple[tuple[str, str], ...]  # (source table, column holding the key)

    @property
    def key(self) -> str:
        return f"{self.name}_key"


@dataclass(frozen=True)
class Link:
    """One immutable row per distinct pair of hub keys, read from one source table."""

    name: str
    source: str
    left: tuple[str, str]  # (hub name, source column)
    right: tuple[str, str]

    @property
    def key(self) -> str:
        return f"{self.name}_key"


@dataclass(frozen=True)
class VersionedSatellite:
    """Type 2 history of attributes of a hub (or link) parent, one version per load time."""

    name: str
    source: str
    parent: str  # hub or link name
    attributes: tuple[str, ...]


@dataclass(frozen=True)
class EventSatellite:
    """Immutable events of a hub parent, one per parent and event time."""

    name: str
    source: str
    parent: str
    event_time: str
    tiebreak: str  # source row id: the smaller wins among records of one event
    attributes: tuple[str, ...]


HUBS: dict[str, Hub] = {
    h.name: h
    for h in [
        Hub("hub_user", "user_external_id", USER_SERVICE,
            (("users", "user_external_id"), ("user_addresses", "user_external_id"),
             ("orders", "user_external_id"), ("user_status_history", "user_external_id"))),
        Hub("hub_address", "address_external_id", USER_SERVICE,
            (("user_addresses", "address_external_id"),
             ("orders", "delivery_address_external_id"),
             ("shipments", "destination_address_external_id"))),
        Hub("hub_order", "order_external_id", ORDER_SERVICE,
            (("orders", "order_external_id"), ("order_items", "order_external_id"),
             ("order_status_history", "order_external_id"), ("shipments", "order_external_id"))),
        Hub("hub_product", "product_sku", ORDER_SERVICE,
            (("products", "product_sku"), ("order_items", "product_sku"))),
        Hub("hub_shipment", "shipment_external_id", LOGISTICS_SERVICE,
            (("shipments", "shipment_external_id"),
             ("shipment_movements", "shipment_external_id"),
             ("shipment_status_history", "shipment_external_id"))),
        Hub("hub_warehouse", "warehouse_code", LOGISTICS_SERVICE,
            (("warehouses", "warehouse_code"), ("shipments", "origin_warehouse_code"))),
        Hub("hub_pickup_point", "pickup_point_code", LOGISTICS_SERVICE,
            (("pickup_points", "pickup_point_code"),
             ("shipments", "destination_pickup_point_code"))),
    ]
}

LINKS: dict[str, Link] = {
    lk.name: lk
    for lk in [
        Link("link_user_address", "user_addresses",
             ("hub_user", "user_external_id"), ("hub_address", "address_external_id")),
        Link("link_order_user", "orders",
             ("hub_order", "order_external_id"), ("hub_user", "user_external_id")),
        Link("link_order_address", "orders",
             ("hub_order", "order_external_id"), ("hub_address", "delivery_address_external_id")),
        Link("link_order_item", "order_items",
             ("hub_order", "order_external_id"), ("hub_product", "product_sku")),
        Link("link_shipment_order", "shipments",
             ("hub_shipment", "shipment_external_id"), ("hub_order", "order_external_id")),
        Link("link_shipment_warehouse", "shipments",
             ("hub_shipment", "shipment_external_id"), ("hub_warehouse", "origin_warehouse_code")),
        Link("link_shipment_pickup_point", "shipments",
             ("hub_shipment", "shipment_external_id"),
             ("hub_pickup_point", "destination_pickup_point_code")),
        Link("link_shipment_address", "shipments",
             ("hub_shipment", "shipment_external_id"),
             ("hub_address", "destination_address_external_id")),
    ]
}

_VALID = ("effective_from", "effective_to", "is_current")
_AUD = ("created_at", "updated_at", "created_by", "updated_by")

VERSIONED_SATELLITES: dict[str, VersionedSatellite] = {
    s.name: s
    for s in [
        VersionedSatellite(
            "sat_user_details", "users", "hub_user",
            ("email", "first_name", "last_name", "phone", "date_of_birth", "registration_date",
             "status") + _VALID + _AUD),
        VersionedSatellite(
            "sat_user_address_details", "user_addresses", "hub_address",
            ("address_type", "country", "region", "city", "street_address", "postal_code",
             "apartment", "is_default") + _VALID + _AUD),
        VersionedSatellite(
            "sat_order_details", "orders", "hub_order",
            ("order_number", "order_date", "status", "delivery_type", "expected_delivery_date",
             "actual_delivery_date", "payment_method", "payment_status") + _VALID + _AUD),
        VersionedSatellite(
            "sat_order_financial", "orders", "hub_order",
            ("subtotal", "tax_amount", "shipping_cost", "discount_amount", "total_amount",
             "currency") + _VALID),
        VersionedSatellite(
            "sat_product_details", "products", "hub_product",
            ("product_name", "category", "brand", "weight_grams", "dimensions_length_cm",
             "dimensions_width_cm", "dimensions_height_cm", "is_active") + _VALID + _AUD),
        VersionedSatellite(
            "sat_product_price", "products", "hub_product",
            ("price", "currency") + _VALID),
        VersionedSatellite(
            "sat_order_item_details", "order_items", "link_order_item",
            ("quantity", "unit_price", "total_price", "product_name_snapshot",
             "product_category_snapshot", "product_brand_snapshot") + _AUD),
        VersionedSatellite(
            "sat_warehouse_details", "warehouses", "hub_warehouse",
            ("warehouse_name", "warehouse_type", "country", "region", "city", "street_address",
             "postal_code", "is_active", "max_capacity_cubic_meters", "operating_hours",
             "contact_phone", "manager_name") + _VALID + _AUD),
        VersionedSatellite(
            "sat_pickup_point_details", "pickup_points", "hub_pickup_point",
            ("pickup_point_name", "pickup_point_type", "country", "region", "city",
             "street_address", "postal_code", "is_active", "max_capacity_packages",
             "operating_hours", "contact_phone", "partner_name") + _VALID + _AUD),
        VersionedSatellite(
            "sat_shipment_details", "shipments", "hub_shipment",
            ("tracking_number", "status", "weight_grams", "volume_cubic_cm", "package_count",
             "destination_type", "created_date", "dispatched_date", "estimated_delivery_date",
             "actual_delivery_date", "delivery_notes", "recipient_name", "delivery_signature")
            + _VALID + _AUD),
    ]
}

EVENT_SATELLITES: dict[str, EventSatellite] = {
    s.name: s
    for s in [
        EventSatellite(
            "sat_user_status_history", "user_status_history", "hub_user", "changed_at",
            "history_id",
            ("old_status", "new_status", "change_reason", "session_id", "ip_address",
             "user_agent")),
        EventSatellite(
            "sat_order_status_history", "order_status_history", "hub_order", "changed_at",
            "history_id",
            ("old_status", "new_status", "change_reason", "changed_by", "session_id",
             "ip_address", "notes")),
        EventSatellite(
            "sat_shipment_movement", "shipment_movements", "hub_shipment", "movement_datetime",
            "movement_id",
            ("movement_type", "location_type", "location_code", "operator_name", "notes",
             "latitude", "longitude", "created_at", "created_by")),
        EventSatellite(
            "sat_shipment_status_history", "shipment_status_history", "hub_shipment",
            "changed_at", "history_id",
            ("old_status", "new_status", "change_reason", "changed_by", "location_type",
             "location_code", "notes", "customer_notified")),
    ]
}

SOURCE_SYSTEM_HUB = "source_system_hub"

# Load order: parents before children, so a reader never sees a dangling key.
VAULT_TABLES: list[str] = (
    [SOURCE_SYSTEM_HUB] + list(HUBS) + list(LINKS)
    + list(VERSIONED_SATELLITES) + list(EVENT_SATELLITES)
)


def parent_key_column(parent: str) -> str:
    return f"{parent}_key"
