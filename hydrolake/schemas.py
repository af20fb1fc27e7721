"""Column lists and Spark schemas of the raw, Silver and Gold tables."""

from pyspark.sql import types as T

# Raw wide samples: one column per CSV header field, stored engine-safe names.
SAMPLE_COLUMNS = [
    "country", "area", "waterbody_type", "sample_date",
    "ammonia_mg_l", "biochemical_oxygen_demand_mg_l", "dissolved_oxygen_mg_l",
    "orthophosphate_mg_l", "ph_ph_units", "temperature_cel", "nitrogen_mg_l",
    "nitrate_mg_l", "ccme_values", "ccme_wqi",
]

# The nine numeric sample measures, in stored order.
SAMPLE_MEASURES = SAMPLE_COLUMNS[4:13]

# Raw long observations: 17 string columns in CSV header order.
OBSERVATION_COLUMNS = [
    "id", "sampling_point_notation", "sampling_point_pref_label",
    "sampling_point_longitude", "sampling_point_latitude", "sampling_point_region",
    "sampling_point_area", "sampling_point_sub_area", "sampling_point_status",
    "sampling_point_type", "phenomenon_time", "sampling_purpose",
    "sample_material_type", "determinand_notation", "determinand_pref_label",
    "result", "unit",
]

# Header names of the sample and observation files in the public archives, by column.
SAMPLE_HEADERS = dict(zip(SAMPLE_COLUMNS, [
    "Country", "Area", "Waterbody Type", "Date", "Ammonia (mg/l)", "Biochemical Oxygen Demand (mg/l)", "Dissolved Oxygen (mg/l)",
    "Orthophosphate (mg/l)", "pH (ph units)", "Temperature (cel)", "Nitrogen (mg/l)", "Nitrate (mg/l)", "CCME_Values", "CCME_WQI",
]))
OBSERVATION_HEADERS = dict(zip(OBSERVATION_COLUMNS, [
    "id", "samplingPoint.notation", "samplingPoint.prefLabel", "samplingPoint.longitude", "samplingPoint.latitude",
    "samplingPoint.region", "samplingPoint.area", "samplingPoint.subArea", "samplingPoint.samplingPointStatus",
    "samplingPoint.samplingPointType", "phenomenonTime", "samplingPurpose", "sampleMaterialType", "determinand.notation",
    "determinand.prefLabel", "result", "unit",
]))

LINEAGE_COLUMN = "source_file"

# The water quality classes of the CCME index, best first.
WQI_CLASSES = ["Excellent", "Good", "Fair", "Marginal", "Poor"]

# Determinand codes with a fixed meaning in the rules and reports.
PH_CODE = "0061"
TEMPERATURE_CODE = "0076"
AMMONIA_CODE = "0111"
NITRATE_CODE = "0117"


def _strings(names):
    return [T.StructField(n, T.StringType(), True) for n in names]


SILVER_SAMPLES_SCHEMA = T.StructType(_strings(SAMPLE_COLUMNS))

SILVER_OBSERVATIONS_SCHEMA = T.StructType(
    _strings(OBSERVATION_COLUMNS) + [T.StructField("result_clean", T.FloatType(), True)]
)

STATION_DIMENSION_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType(), True),
    T.StructField("area_name", T.StringType(), True),
    T.StructField("latitude", T.FloatType(), True),
    T.StructField("longitude", T.FloatType(), True),
    T.StructField("population_density", T.FloatType(), True),
])

GOLD_SAMPLES_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType(), True), T.StructField("year", T.IntegerType(), True)]
    + _strings(SAMPLE_COLUMNS[:4])
    + [T.StructField(c, T.FloatType(), True) for c in SAMPLE_MEASURES]
    + _strings(["ccme_wqi"])
    + [T.StructField("population_density", T.FloatType(), True)]
)

GOLD_OBSERVATIONS_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType(), True), T.StructField("year", T.IntegerType(), True)]
    + _strings([
        "id", "area_name", "sampling_point_status", "sampling_point_type",
        "phenomenon_time", "sampling_purpose", "sample_material_type",
        "determinand_notation", "determinand_pref_label",
    ])
    + [T.StructField("result_clean", T.FloatType(), True), T.StructField("unit", T.StringType(), True),
       T.StructField("population_density", T.FloatType(), True)]
)

GOLD_PARTITION_COLUMNS = ["station_id", "year"]
