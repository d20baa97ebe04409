SELECT member_id, member_name, member_address, reg_date FROM {{streaming/stream_address_upserts}}
