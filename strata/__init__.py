"""strata: a PySpark warehouse that turns raw CRM and ERP extracts into a star schema.

Layers: bronze (feeds as delivered), silver (cleansed and typed) and gold
(customer and product dimensions with dense surrogate keys, and a sales fact),
with data-quality checks, reports, approximate analytics, customer segments and
streaming variants of the loads. ``strata.jobs`` has one runnable job per
result; ``python -m strata <job> <source_dir>`` runs one from the command line.
"""

__version__ = "0.1.0"
