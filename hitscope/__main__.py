from hitscope.cli import main

main()
