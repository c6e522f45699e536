-- Every command linked to the first command with the same client scan id.
SELECT command_seq, client_scan_id,
    min(command_seq) OVER (PARTITION BY upper(trim(client_scan_id))) AS first_command_seq,
    command_seq <> min(command_seq) OVER (PARTITION BY upper(trim(client_scan_id))) AS is_retry,
    count(*) OVER (PARTITION BY upper(trim(client_scan_id))) AS attempts
FROM scan_commands
