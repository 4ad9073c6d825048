-- uses: judged_log
SELECT msg_partition, msg_offset, stage, error_class FROM judged_log
