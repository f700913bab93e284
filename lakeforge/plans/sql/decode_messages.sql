SELECT * FROM ({decoded_messages})
