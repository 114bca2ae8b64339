SELECT date, storage_region, gas_total FROM ${load_gas_storage}
