"""Declared schemas of the delivered feeds.

Readers apply these on read so that a malformed file never silently changes
a column's type; inference is only used when a caller asks for it.
"""

from __future__ import annotations

CIRCUITS = ("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, "
            "country STRING, lat DOUBLE, lng DOUBLE, alt INT, url STRING")
RACES = ("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, "
         "date DATE, time STRING, url STRING")
CONSTRUCTORS = ("constructorId BIGINT, constructorRef STRING, name STRING, "
                "nationality STRING, url STRING")
DRIVERS = ("driverId BIGINT, driverRef STRING, number INT, code STRING, "
           "name STRUCT<forename: STRING, surname: STRING>, dob DATE, "
           "nationality STRING, url STRING")
RESULTS = ("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
           "number INT, grid INT, position INT, positionText STRING, "
           "positionOrder INT, points FLOAT, laps INT, time STRING, "
           "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
           "fastestLapSpeed FLOAT, statusId STRING, file_date DATE")
PIT_STOPS = ("raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, "
             "duration STRING, milliseconds INT, file_date DATE")
LAP_TIMES = ("raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, "
             "milliseconds INT, file_date DATE")
QUALIFYING = ("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, "
              "constructorId BIGINT, number INT, position INT, q1 STRING, "
              "q2 STRING, q3 STRING, file_date DATE")

ADDRESS = ("STRUCT<AddressLine: STRING, City: STRING, ContactNumber: STRING, "
           "PinCode: STRING, State: STRING>")
LINE_ITEM = ("STRUCT<ItemCode: STRING, ItemDescription: STRING, ItemPrice: DOUBLE, "
             "ItemQty: BIGINT, TotalValue: DOUBLE>")
INVOICE = ("InvoiceNumber STRING, CreatedTime BIGINT, StoreID STRING, PosID STRING, "
           "CashierID STRING, CustomerType STRING, CustomerCardNo STRING, "
           "TotalAmount DOUBLE, NumberOfItems BIGINT, PaymentMethod STRING, "
           "TaxableAmount DOUBLE, CGST DOUBLE, SGST DOUBLE, CESS DOUBLE, "
           f"DeliveryType STRING, DeliveryAddress {ADDRESS}, "
           f"InvoiceLineItems ARRAY<{LINE_ITEM}>")

MESSAGE = ("key STRING, value STRING, topic STRING, partition INT, offset BIGINT, "
           "timestamp TIMESTAMP")
TRADE_VALUE = "CreatedTime STRING, Type STRING, Amount DOUBLE, BrokerCode STRING"
SENSOR_VALUE = "CreatedTime STRING, Reading DOUBLE"

BULLETIN = "file_name STRING, format STRING, body STRING, arrived_at TIMESTAMP"
BULLETIN_RECORD_JSON = ("file_name STRING, position STRING, classcode STRING, "
                        "salary_start DOUBLE, salary_end DOUBLE, start_date STRING, "
                        "end_date STRING, req STRING, notes STRING, duties STRING, "
                        "selection STRING, experience_length STRING, job_type STRING, "
                        "education_length STRING, school_type STRING, "
                        "application_location STRING")

RATINGS = "userID BIGINT, movieID BIGINT, rating INT, timestamp BIGINT"
