-- The CRC-32 of the UTF-8 bytes of every key that a store may hold.
WITH keys AS (
    SELECT zuid AS store_key FROM app_tags_incr UNION SELECT zuid FROM app_tags_whole
    UNION SELECT uid FROM pc_tags_incr UNION SELECT uid FROM pc_tags_whole
    UNION SELECT split_part(line, chr(1), 1) FROM whole_profiles
    UNION SELECT split_part(line, chr(1), 1) FROM daily_profiles
)
SELECT store_key, xor(4294967295, list_reduce(
    [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode(store_key)), '..')],
    lambda crc, byte: list_reduce(
        range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)),
    4294967295
)) AS checksum
FROM keys WHERE store_key IS NOT NULL
