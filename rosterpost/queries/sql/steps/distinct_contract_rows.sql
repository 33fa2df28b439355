SELECT DISTINCT member_id, contract_ref, contract_name FROM contracts
