"""Default supply chain occupations, used to seed a store when no intake list is provided."""

from pyspark.sql import DataFrame, SparkSession

from wagemill import schemas
from wagemill.session import create_small_df

# Standard Occupational Classification codes and titles, each with its category, level and function.
STANDARD_OCCUPATIONS = (
    ("11-3061", "Purchasing Managers", "core", "Management", "Procurement & Sourcing"),
    (
        "11-3071",
        "Transportation, Storage, and Distribution Managers",
        "core",
        "Management",
        "Transportation & Logistics",
    ),
    (
        "11-9199",
        "Managers, All Other (includes Operations Managers)",
        "core",
        "Management",
        "General Operations",
    ),
    (
        "13-1081",
        "Logisticians",
        "core",
        "Core SCM Professional",
        "Supply Chain Planning",
    ),
    (
        "13-1023",
        "Purchasing Agents, Except Wholesale, Retail, and Farm Products",
        "core",
        "Core SCM Professional",
        "Procurement & Sourcing",
    ),
    (
        "13-1022",
        "Wholesale and Retail Buyers, Except Farm Products",
        "core",
        "Core SCM Professional",
        "Procurement & Sourcing",
    ),
    (
        "13-1199",
        "Business Operations Specialists, All Other (includes Supply Chain Analysts)",
        "core",
        "Core SCM Professional",
        "Supply Chain Analysis",
    ),
    (
        "13-1111",
        "Management Analysts (often work on supply chain optimization)",
        "core",
        "SCM-Adjacent Analytical",
        "Process Optimization",
    ),
    (
        "15-2031",
        "Operations Research Analysts",
        "core",
        "SCM-Adjacent Analytical",
        "Process Optimization",
    ),
    (
        "17-2112",
        "Industrial Engineers",
        "core",
        "SCM-Adjacent Analytical",
        "Process Optimization",
    ),
    (
        "43-5011",
        "Cargo and Freight Agents",
        "core",
        "Operational/Support",
        "Transportation & Logistics",
    ),
    (
        "43-5061",
        "Production, Planning, and Expediting Clerks",
        "core",
        "Operational/Support",
        "Production Planning",
    ),
    (
        "43-5071",
        "Shipping, Receiving, and Traffic Clerks",
        "core",
        "Operational/Support",
        "Transportation & Logistics",
    ),
    (
        "53-1047",
        "Traffic Technicians",
        "core",
        "Operational/Support",
        "Transportation & Logistics",
    ),
    (
        "13-1021",
        "Buyers and Purchasing Agents, Farm Products",
        "extended",
        "Core SCM Professional",
        "Procurement & Sourcing",
    ),
    (
        "43-5021",
        "Couriers and Messengers",
        "extended",
        "Operational/Support",
        "Transportation & Logistics",
    ),
    (
        "43-5052",
        "Postal Service Mail Carriers",
        "extended",
        "Operational/Support",
        "Transportation & Logistics",
    ),
    (
        "53-7064",
        "Packers and Packagers, Hand",
        "extended",
        "Operational/Support",
        "Other SCM Functions",
    ),
    (
        "53-7065",
        "Stockers and Order Fillers",
        "extended",
        "Operational/Support",
        "Other SCM Functions",
    ),
)


def standard_occupations(spark: SparkSession) -> DataFrame:
    """Return the standard occupations as intake records with line numbers."""
    rows = [
        (line_number, *row)
        for line_number, row in enumerate(STANDARD_OCCUPATIONS, start=1)
    ]
    return create_small_df(spark, rows, schemas.CATALOG_INTAKE_SCHEMA)
