-- uses: quality_gate_run
SELECT total_rows, rejected_rows, quarantine_rate, gate_passed FROM quality_gate_run
