"""The typed ad log: 85 columns in delivery order.

Each raw log line carries these fields, comma-separated, in this order.
Types are the stored Parquet types: string, int (32-bit) or double.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names and stored types of the ad log, in field order.
AD_LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"), ("uuid", "string"),
    ("device", "string"), ("client", "int"), ("osversion", "string"), ("density", "string"),
    ("pw", "int"), ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"), ("ispname", "string"),
    ("networkmannerid", "int"), ("networkmannername", "string"), ("iseffective", "int"),
    ("isbilling", "int"), ("adspacetype", "int"), ("adspacetypename", "string"),
    ("devicetype", "int"), ("processnode", "int"), ("apptype", "int"), ("district", "string"),
    ("paymode", "int"), ("isbid", "int"), ("bidprice", "double"), ("winprice", "double"),
    ("iswin", "int"), ("cur", "string"), ("rate", "double"), ("cnywinprice", "double"),
    ("imei", "string"), ("mac", "string"), ("idfa", "string"), ("openudid", "string"),
    ("androidid", "string"), ("rtbprovince", "string"), ("rtbcity", "string"),
    ("rtbdistrict", "string"), ("rtbstreet", "string"), ("storeurl", "string"),
    ("realip", "string"), ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"),
    ("ah", "int"), ("imeimd5", "string"), ("macmd5", "string"), ("idfamd5", "string"),
    ("openudidmd5", "string"), ("androididmd5", "string"), ("imeisha1", "string"),
    ("macsha1", "string"), ("idfasha1", "string"), ("openudidsha1", "string"),
    ("androididsha1", "string"), ("uuidunknow", "string"), ("userid", "string"),
    ("iptype", "int"), ("initbidprice", "double"), ("adpayment", "double"),
    ("agentrate", "double"), ("lomarkrate", "double"), ("adxrate", "double"),
    ("title", "string"), ("keywords", "string"), ("tagid", "string"),
    ("callbackdate", "string"), ("channelid", "string"), ("mediatype", "int"),
]

AD_LOG_FIELD_COUNT = len(AD_LOG_FIELDS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in AD_LOG_FIELDS]
)

# Device ID columns in priority order, with the prefix each ID gets.
# Three tiers: raw values, then their md5 forms, then their sha1 forms.
DEVICE_ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AD"),
    ("imeimd5", "IM"), ("macmd5", "MC"), ("idfamd5", "ID"), ("openudidmd5", "OD"),
    ("androididmd5", "AD"),
    ("imeisha1", "IM"), ("macsha1", "MC"), ("idfasha1", "ID"), ("openudidsha1", "OD"),
    ("androididsha1", "AD"),
]

# The user name given to log rows that carry no device ID at all.
NO_ID_USER = "其他"
