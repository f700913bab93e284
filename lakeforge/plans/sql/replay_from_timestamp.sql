SELECT * FROM ({decoded_messages}) WHERE "timestamp" >= TIMESTAMPTZ '2019-02-08 00:00:00+00'
