SELECT member_id, contract_code FROM contracts
