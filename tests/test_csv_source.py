"""CSV export of a service table (rows made up for the test)."""

import os
import tempfile
from datetime import datetime
from decimal import Decimal

from tessera.plans import quality
from tessera.sources.tables import read_service_csv, with_serial_ids

CSV = '''product_sku,product_name,category,brand,price,currency,weight_grams,dimensions_length_cm,dimensions_width_cm,dimensions_height_cm,is_active,effective_from,effective_to,is_current,created_at,updated_at,created_by,updated_by
SKU-2,"Lamp, ""large""",Home,Acme,12.50,USD,,,,,t,2024-01-01 00:00:00,,t,2024-01-01 00:00:00,2024-01-01 00:00:00,loader,loader
SKU-1,"Two
line name",Tools,Acme,not-a-price,usd,250,1.5,2,3,f,2024-01-02 10:00:00,,t,2024-01-02 10:00:00,2024-01-02 10:00:00,loader,loader
'''


def test_csv_load_types_and_serial_ids(spark):
    folder = tempfile.mkdtemp(prefix="tessera-csv-")
    path = os.path.join(folder, "order_service_products.csv")
    with open(path, "w") as f:
        f.write(CSV)
    df = read_service_csv(spark, path, "products")
    rows = {r.product_sku: r for r in df.collect()}
    assert rows["SKU-2"].product_name == 'Lamp, "large"' and rows["SKU-2"].price == Decimal("12.50")
    assert rows["SKU-2"].weight_grams is None and rows["SKU-2"].is_active is True
    assert rows["SKU-1"].product_name == "Two\nline name" and rows["SKU-1"].price is None
    assert rows["SKU-1"].dimensions_length_cm == Decimal("1.50") and rows["SKU-1"].is_active is False
    assert rows["SKU-1"].effective_from == datetime(2024, 1, 2, 10)
    ids = {r.product_sku: r.product_id for r in with_serial_ids(df, "products", start=100).collect()}
    assert ids == {"SKU-2": 101, "SKU-1": 102}
    missing = quality.required_column_check({"products": with_serial_ids(df, "products")}).collect()
    assert [(r.row_id, r.rule) for r in missing] == [(2, "required:price")]
