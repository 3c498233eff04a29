-- The shard is the CRC-32 of the uid, worked out bit by bit, modulo 10.
-- uses: actions
SELECT uid, format(E'*2\r\n$3\r\ndel\r\n${}\r\n{}\r', strlen(uid), uid) AS kv,
    (xor(4294967295, list_reduce(
        [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode(uid)), '..')],
        lambda crc, byte: list_reduce(
            range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)),
        4294967295
    )) % 10)::INTEGER AS partition_id
FROM (SELECT DISTINCT uid FROM actions WHERE action_type = 9 AND uid <> '')
